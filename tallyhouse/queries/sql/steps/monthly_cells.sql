-- The pivot in long form.
SELECT branch, account_no, sub_account, year_month, direction, category,
    count(*) AS bookings, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM labelled_ledger
GROUP BY ALL
