WITH periods AS (
    SELECT branch, account_no, sub_account, min(booking_date) AS since, max(booking_date) AS until
    FROM valid_lines
    WHERE kind = 'history'
    GROUP BY branch, account_no, sub_account, file_path
    UNION ALL
    SELECT branch, account_no, sub_account,
        CASE WHEN regexp_full_match(ends[1], '\d\d?\.\d\d?\.\d{4}') AND ends[1] NOT LIKE '%0000'
            THEN try_strptime(ends[1], '%d.%m.%Y')::DATE END,
        CASE WHEN regexp_full_match(ends[2], '\d\d?\.\d\d?\.\d{4}') AND ends[2] NOT LIKE '%0000'
            THEN try_strptime(ends[2], '%d.%m.%Y')::DATE END
    FROM (SELECT *, string_split(lines[2], ' - ') AS ends FROM opened_files)
    WHERE kind = 'download' AND header_ok AND len(ends) = 2
),
covered AS (
    SELECT DISTINCT branch, account_no, sub_account, unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE AS day
    FROM periods
),
gaps AS (
    SELECT branch, account_no, sub_account, day + 1 AS gap_from,
        lead(day) OVER (PARTITION BY branch, account_no, sub_account ORDER BY day) - 1 AS gap_to
    FROM covered
)
SELECT *, (gap_to - gap_from + 1)::INT AS gap_days FROM gaps WHERE gap_from <= gap_to
