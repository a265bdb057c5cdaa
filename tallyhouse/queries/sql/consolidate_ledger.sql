SELECT branch, account_no, sub_account,
    booking_date, value_date, booking_type, counterparty, purpose, iban, bic, customer_ref, mandate_ref,
    creditor_id, third_party_fees, stated_amount, alternate_payee, order_count, cheque_count, debit, credit, currency,
    booking_id, downloaded_at, line_no
FROM ranked_copies
WHERE copy_no = 1
