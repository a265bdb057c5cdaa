SELECT branch, account_no, sub_account, downloaded_at, line_no,
    booking_date, value_date, booking_type, counterparty, purpose, iban, bic, customer_ref, mandate_ref,
    creditor_id, third_party_fees, stated_amount, alternate_payee, order_count, cheque_count, debit, credit, currency,
    year(downloaded_at) || 'Q' || quarter(downloaded_at) AS merge_round
FROM ranked_copies
WHERE copy_no = 1 AND booking_id IS NULL
