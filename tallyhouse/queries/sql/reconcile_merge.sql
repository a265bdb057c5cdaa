SELECT branch, account_no, sub_account,
    count(*) FILTER (stage = 'history') AS history_rows,
    count(*) FILTER (stage = 'delivered') AS delivered_rows,
    count(*) FILTER (stage = 'delivered') - count(*) FILTER (stage = 'distinct') AS redelivered_rows,
    count(reject_reason) AS rejected_rows,
    count(*) FILTER (stage = 'distinct' AND reject_reason IS NULL) AS new_rows,
    count(copy_no) AS combined_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows,
    count(*) FILTER (copy_no = 1) AS merged_rows,
    combined_rows = history_rows + new_rows AS ok
FROM (
    SELECT *, 'history' AS stage FROM ledger_bookings
    UNION ALL BY NAME SELECT branch, account_no, sub_account, 'delivered' AS stage FROM download_rows
    UNION ALL BY NAME SELECT DISTINCT *, 'distinct' AS stage FROM typed_downloads
    UNION ALL BY NAME SELECT * FROM ranked_copies
)
GROUP BY branch, account_no, sub_account
