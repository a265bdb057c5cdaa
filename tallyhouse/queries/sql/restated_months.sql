WITH added AS (
    SELECT branch, account_no, sub_account, year_month, direction, category,
        count(*) AS added_bookings, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS added_amount
    FROM labelled_merge
    WHERE booking_id IS NULL
    GROUP BY ALL
)
SELECT added.*, amount AS amount_before, (coalesce(amount, 0) + added_amount)::DECIMAL(28, 2) AS amount_after
FROM added
JOIN (SELECT branch, account_no, sub_account, max(year_month) AS open_month FROM monthly_cells GROUP BY ALL)
    USING (branch, account_no, sub_account)
LEFT JOIN monthly_cells USING (branch, account_no, sub_account, year_month, direction, category)
WHERE year_month < open_month
