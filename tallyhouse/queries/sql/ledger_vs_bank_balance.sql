WITH latest AS (
    SELECT * FROM stated_balances
    WHERE closing_day IS NOT NULL AND new_balance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch, account_no, sub_account ORDER BY closing_day DESC, downloaded_at DESC, file_path
    ) = 1
),
balances AS (
    SELECT branch, account_no, sub_account, latest.file_path, closing_day AS balance_date, new_balance AS bank_balance,
        (coalesce(max(opening_balance), 0)
            + coalesce(sum(debit) FILTER (booking_date <= closing_day), 0)
            + coalesce(sum(credit) FILTER (booking_date <= closing_day), 0))::DECIMAL(28, 2) AS ledger_balance
    FROM latest
    LEFT JOIN merged_lines USING (branch, account_no, sub_account)
    LEFT JOIN opening_balances USING (branch, account_no, sub_account)
    GROUP BY ALL
)
SELECT *, (ledger_balance - bank_balance)::DECIMAL(28, 2) AS difference FROM balances
