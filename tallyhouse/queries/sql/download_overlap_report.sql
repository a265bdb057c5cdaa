SELECT branch, account_no, sub_account, downloaded_at, count(*) AS valid_rows,
    count(ledger_id) AS in_ledger,
    count(*) FILTER (ledger_id IS NULL AND first_downloaded_at < downloaded_at) AS in_earlier_download,
    count(*) FILTER (ledger_id IS NULL AND first_downloaded_at = downloaded_at AND copy_no > 1) AS repeated_within,
    count(*) FILTER (copy_no = 1) AS added,
    count(*) FILTER (copy_no = 1 AND booking_date < ledger_end) AS backfilled
FROM ranked_copies
LEFT JOIN (SELECT branch, account_no, sub_account, max(booking_date) AS ledger_end FROM ledger_bookings GROUP BY ALL)
    USING (branch, account_no, sub_account)
WHERE booking_id IS NULL
GROUP BY ALL
