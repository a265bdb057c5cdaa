SELECT sub_account, old_category, new_category, count(*) AS bookings,
    count(DISTINCT (branch, account_no)) AS accounts, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
    min(booking_date) AS first_day, max(booking_date) AS last_day
FROM relabelled_ledger
WHERE old_category <> new_category
GROUP BY ALL
