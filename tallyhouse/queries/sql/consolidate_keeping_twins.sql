WITH keyed AS (
    SELECT *, (branch, account_no, sub_account,
        booking_date, value_date, booking_type, counterparty, purpose, iban, bic, creditor_id,
        debit, credit, currency) AS booking
    FROM (FROM ledger_bookings UNION ALL BY NAME FROM valid_downloads)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY booking, downloaded_at ORDER BY booking_id, line_no) AS occurrence
    FROM keyed
)
SELECT * EXCLUDE (booking, booking_id, downloaded_at, line_no), booking_id, downloaded_at, line_no
FROM numbered
QUALIFY row_number() OVER (PARTITION BY booking, occurrence ORDER BY downloaded_at NULLS FIRST) = 1
