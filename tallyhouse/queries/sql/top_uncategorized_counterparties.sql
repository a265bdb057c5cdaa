WITH totals AS (
    SELECT branch, account_no, sub_account, counterparty, count(*) AS bookings,
        coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS volume, max(booking_date) AS last_day
    FROM labelled_ledger
    WHERE category = 'no cat.' AND counterparty IS NOT NULL
    GROUP BY ALL
)
SELECT branch, account_no, sub_account, (row_number() OVER ranking)::INT AS place,
    counterparty, bookings, volume, last_day
FROM totals
WINDOW ranking AS (PARTITION BY branch, account_no, sub_account ORDER BY volume DESC, bookings DESC, counterparty)
QUALIFY place <= 10
