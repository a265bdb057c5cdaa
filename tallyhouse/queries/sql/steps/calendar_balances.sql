-- The balance of every calendar day in an account's months.
WITH spans AS (
    SELECT branch, account_no, sub_account, min(booking_date) AS first_booked, max(booking_date) AS last_booked
    FROM ledger_bookings
    GROUP BY ALL
),
calendar AS (
    SELECT *,
        unnest(generate_series(date_trunc('month', first_booked), last_day(last_booked), INTERVAL 1 DAY))::DATE AS day
    FROM spans
),
days AS (
    SELECT branch, account_no, sub_account, booking_date AS day, sum(debit) AS debit, sum(credit) AS credit
    FROM ledger_bookings
    GROUP BY ALL
)
SELECT *, coalesce(debit, 0) + coalesce(credit, 0) AS movement,
    coalesce(opening_balance, 0) + sum(movement) OVER (PARTITION BY branch, account_no, sub_account ORDER BY day)
        AS balance
FROM calendar
LEFT JOIN days USING (branch, account_no, sub_account, day)
LEFT JOIN opening_balances USING (branch, account_no, sub_account)
