WITH overdrawn AS (
    SELECT *, day - (row_number() OVER (PARTITION BY branch, account_no, sub_account ORDER BY day))::INT AS run
    FROM calendar_balances
    WHERE balance < 0 AND day BETWEEN first_booked AND last_booked
)
SELECT branch, account_no, sub_account, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
    min(balance)::DECIMAL(28, 2) AS lowest_balance, first(day ORDER BY balance, day) AS lowest_day,
    bool_or(day = last_booked) AS ongoing
FROM overdrawn
GROUP BY branch, account_no, sub_account, run
