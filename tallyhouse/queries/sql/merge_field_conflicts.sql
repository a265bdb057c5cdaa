WITH details AS (
    SELECT *,
        unnest(['customer_ref', 'mandate_ref', 'third_party_fees', 'stated_amount',
            'alternate_payee', 'order_count', 'cheque_count']) AS column_name,
        unnest([customer_ref, mandate_ref, third_party_fees, stated_amount,
            alternate_payee, order_count, cheque_count]) AS own_value
    FROM ranked_copies
)
SELECT branch, account_no, sub_account, downloaded_at, line_no, column_name,
    first_value(own_value) OVER same_field AS kept_value, own_value AS dropped_value
FROM details
WINDOW same_field AS (
    PARTITION BY branch, account_no, sub_account, column_name,
        booking_date, value_date, booking_type, counterparty, purpose, iban, bic, creditor_id,
        debit, credit, currency
    ORDER BY copy_no
)
QUALIFY booking_id IS NULL AND kept_value IS DISTINCT FROM dropped_value
