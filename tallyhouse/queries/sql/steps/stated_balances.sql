-- The balances and the closing day that each download states.
SELECT file_path, branch, account_no, sub_account, downloaded_at,
    CASE WHEN regexp_full_match(opening_line[4], '-?(\d+|\d{1,3}(\.\d{3})+)(,\d\d?)?')
        AND length(regexp_replace(opening_line[4], '[-.]|,.*', '', 'g')) <= 16
        THEN replace(replace(opening_line[4], '.', ''), ',', '.')::DECIMAL(18, 2) END AS old_balance,
    CASE WHEN regexp_full_match(footer[4], '-?(\d+|\d{1,3}(\.\d{3})+)(,\d\d?)?')
        AND length(regexp_replace(footer[4], '[-.]|,.*', '', 'g')) <= 16
        THEN replace(replace(footer[4], '.', ''), ',', '.')::DECIMAL(18, 2) END AS new_balance,
    CASE WHEN regexp_full_match(footer[2], '\d\d?\.\d\d?\.\d{4}') AND footer[2] NOT LIKE '%0000'
        THEN try_strptime(footer[2], '%d.%m.%Y')::DATE END AS closing_day
FROM opened_files
WHERE kind = 'download'
