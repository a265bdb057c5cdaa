SELECT branch, account_no, sub_account,
    coalesce(sum(coalesce(debit, credit)), 0)::DECIMAL(28, 2) AS pivot_total,
    (coalesce(sum(debit), 0) + coalesce(sum(credit), 0))::DECIMAL(28, 2) AS balance_change,
    coalesce(sum(credit) FILTER (debit IS NOT NULL), 0)::DECIMAL(28, 2) AS difference,
    difference = 0 AS ties_out,
    count(*) FILTER (debit IS NOT NULL AND credit IS NOT NULL) AS both_amounts,
    count(*) FILTER (debit IS NULL AND credit IS NULL) AS no_amount,
    count(*) FILTER (debit > 0 OR credit < 0) AS wrong_sign
FROM ledger_bookings
GROUP BY branch, account_no, sub_account
