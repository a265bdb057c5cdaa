SELECT branch, account_no, sub_account, downloaded_at, line_no, booking_date, coalesce(debit, credit) AS amount,
    purpose, first_value(purpose) OVER alike AS first_purpose, first_value(booking_id) OVER alike AS first_booking_id
FROM ranked_copies
WHERE copy_no = 1
WINDOW alike AS (
    PARTITION BY branch, account_no, sub_account, booking_date, debit, credit,
        regexp_replace(lower(coalesce(counterparty, '')), '[^\pL\p{Nd}]', '', 'g'),
        regexp_replace(lower(coalesce(purpose, '')), '[^\pL\p{Nd}]', '', 'g')
    ORDER BY booking_id NULLS LAST, downloaded_at, line_no
)
QUALIFY booking_id IS NULL AND row_number() OVER alike > 1
