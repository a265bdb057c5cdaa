WITH totals AS (
    SELECT branch, account_no, sub_account,
        coalesce(nullif(upper(trim(currency, ' ')), ''), 'unknown') AS currency_code,
        count(*) AS bookings,
        coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debit_sum, coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit_sum
    FROM ledger_bookings
    GROUP BY ALL
)
SELECT *, row_number() OVER (account ORDER BY bookings DESC, currency_code) = 1 AS is_main
FROM totals
WINDOW account AS (PARTITION BY branch, account_no, sub_account)
QUALIFY count(*) OVER account > 1
