SELECT * FROM ledger_bookings
QUALIFY booking_id = min(booking_id) OVER (
    PARTITION BY branch, account_no, sub_account,
        booking_date, value_date, booking_type, counterparty, purpose, iban, bic, creditor_id,
        debit, credit, currency
)
