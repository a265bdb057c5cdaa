-- All ledger and download rows, numbered among the copies of their booking.
SELECT *, row_number() OVER same_booking AS copy_no,
    min(booking_id) OVER same_booking AS ledger_id,
    min(downloaded_at) OVER same_booking AS first_downloaded_at
FROM (FROM ledger_bookings UNION ALL BY NAME FROM valid_downloads)
WINDOW same_booking AS (
    PARTITION BY branch, account_no, sub_account,
        booking_date, value_date, booking_type, counterparty, purpose, iban, bic, creditor_id,
        debit, credit, currency
    ORDER BY booking_id NULLS LAST, downloaded_at, line_no
)
