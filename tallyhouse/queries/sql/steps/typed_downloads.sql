-- Downloaded rows with dates and amounts, and the first column that does not convert.
WITH raw AS (
    SELECT branch, account_no, sub_account, downloaded_at, line_no,
        nullif(COLUMNS(* EXCLUDE (branch, account_no, sub_account, downloaded_at, line_no)), '')
    FROM download_rows
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(booking_date, '\d\d?\.\d\d?\.\d{4}') AND booking_date NOT LIKE '%0000'
            THEN try_strptime(booking_date, '%d.%m.%Y')::DATE END AS booked_on,
        CASE WHEN regexp_full_match(value_date, '\d\d?\.\d\d?\.\d{4}') AND value_date NOT LIKE '%0000'
            THEN try_strptime(value_date, '%d.%m.%Y')::DATE END AS valued_on,
        CASE WHEN regexp_full_match(debit, '-?(\d+|\d{1,3}(\.\d{3})+)(,\d\d?)?')
            AND length(regexp_replace(debit, '[-.]|,.*', '', 'g')) <= 16
            THEN replace(replace(debit, '.', ''), ',', '.')::DECIMAL(18, 2) END AS paid_out,
        CASE WHEN regexp_full_match(credit, '-?(\d+|\d{1,3}(\.\d{3})+)(,\d\d?)?')
            AND length(regexp_replace(credit, '[-.]|,.*', '', 'g')) <= 16
            THEN replace(replace(credit, '.', ''), ',', '.')::DECIMAL(18, 2) END AS paid_in
    FROM raw
)
SELECT * EXCLUDE (booked_on, valued_on, paid_out, paid_in)
    REPLACE (booked_on AS booking_date, valued_on AS value_date, paid_out AS debit, paid_in AS credit),
    CASE
        WHEN booked_on IS NULL THEN 'booking_date'
        WHEN valued_on IS NULL AND parsed.value_date IS NOT NULL THEN 'value_date'
        WHEN paid_out IS NULL AND parsed.debit IS NOT NULL THEN 'debit'
        WHEN paid_in IS NULL AND parsed.credit IS NOT NULL THEN 'credit'
    END AS reject_reason
FROM parsed
