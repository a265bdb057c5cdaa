-- The first line for each booking of an account.
SELECT * FROM valid_lines
QUALIFY row_number() OVER (
    PARTITION BY branch, account_no, sub_account,
        booking_date, value_date, booking_type, counterparty, purpose, iban, bic, creditor_id,
        debit, credit, currency
    ORDER BY downloaded_at NULLS FIRST, file_path, line_no
) = 1
