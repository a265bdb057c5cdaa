WITH days AS (
    SELECT branch, account_no, sub_account, CASE WHEN debit IS NOT NULL THEN 'Ausgabe' ELSE 'Einnahme' END AS direction,
        iban, booking_date, sum(coalesce(debit, credit)) AS amount
    FROM ledger_bookings
    WHERE iban IS NOT NULL AND coalesce(debit, credit) IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, booking_date - lag(booking_date) OVER payee AS gap
    FROM days
    WINDOW payee AS (PARTITION BY branch, account_no, sub_account, direction, iban ORDER BY booking_date)
)
SELECT branch, account_no, sub_account, direction, iban,
    CASE
        WHEN avg((gap BETWEEN 26 AND 35)::INT) >= 0.75 THEN 'monthly'
        WHEN avg((gap BETWEEN 85 AND 97)::INT) >= 0.75 THEN 'quarterly'
        WHEN avg((gap BETWEEN 358 AND 372)::INT) >= 0.75 THEN 'yearly'
    END AS cadence,
    count(*) AS payment_days, min(booking_date) AS first_day, max(booking_date) AS last_day,
    sum(amount)::DECIMAL(28, 2) AS total_amount, last(amount ORDER BY booking_date)::DECIMAL(28, 2) AS last_amount,
    (last_day + to_months(CASE cadence WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 ELSE 12 END))::DATE AS next_due
FROM gaps
GROUP BY branch, account_no, sub_account, direction, iban
HAVING payment_days >= 3 AND cadence IS NOT NULL
