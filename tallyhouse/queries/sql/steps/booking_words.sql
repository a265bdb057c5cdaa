-- The distinct words of each booking.
SELECT booking_id, sub_account, category,
    list_distinct(regexp_extract_all(concat_ws(' ', counterparty, purpose), '\pL{4,}')) AS words
FROM labelled_ledger
