SELECT * EXCLUDE (booking_id, downloaded_at, line_no, reject_reason), booking_id, downloaded_at, line_no
FROM (FROM ledger_bookings UNION ALL BY NAME FROM typed_downloads WHERE reject_reason IS NULL)
