SELECT branch, account_no, sub_account, stage, count(*) AS row_count,
    coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debit_sum, coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit_sum,
    min(booking_date) AS first_day, max(booking_date) AS last_day
FROM (
    SELECT *, 'history' AS stage FROM ledger_bookings
    UNION ALL BY NAME SELECT *, 'download' AS stage FROM valid_downloads
    UNION ALL BY NAME SELECT *, 'merged' AS stage FROM ranked_copies WHERE copy_no = 1
)
GROUP BY ALL
