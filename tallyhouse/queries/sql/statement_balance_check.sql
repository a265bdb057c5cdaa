WITH booked AS (
    SELECT file_path, sum(coalesce(debit, 0)) + sum(coalesce(credit, 0)) AS total FROM valid_lines GROUP BY file_path
)
SELECT file_path, branch, account_no, sub_account, old_balance, new_balance,
    coalesce(total, 0)::DECIMAL(28, 2) AS booked_sum,
    (new_balance - booked_sum - old_balance)::DECIMAL(28, 2) AS difference,
    CASE WHEN difference IS NULL THEN 'unreadable' WHEN difference = 0 THEN 'ok' ELSE 'mismatch' END AS status
FROM stated_balances LEFT JOIN booked USING (file_path)
