SELECT booking_id, branch, account_no, sub_account, booking_date,
    row_number() OVER (PARTITION BY branch, account_no, sub_account ORDER BY booking_date DESC, booking_id) AS position
FROM ledger_bookings
