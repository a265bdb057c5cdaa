WITH listings AS (
    SELECT branch, account_no, sub_account,
        booking_date, value_date, booking_type, counterparty, purpose, iban, bic, creditor_id,
        debit, credit, currency, count(*) AS copies, downloaded_at, count(DISTINCT customer_ref) AS distinct_refs
    FROM valid_downloads
    GROUP BY ALL
)
SELECT *, ((copies - 1) * (coalesce(debit, 0)::DECIMAL(19, 2) + coalesce(credit, 0)))::DECIMAL(28, 2) AS lost_amount
FROM listings
WHERE copies > 1
QUALIFY row_number() OVER (
    PARTITION BY branch, account_no, sub_account,
        booking_date, value_date, booking_type, counterparty, purpose, iban, bic, creditor_id,
        debit, credit, currency
    ORDER BY copies DESC, downloaded_at
) = 1
