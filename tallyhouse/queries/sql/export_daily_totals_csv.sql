SELECT branch, account_no, sub_account, downloaded_at,
    1 + row_number() OVER (PARTITION BY branch, account_no, sub_account, downloaded_at ORDER BY booking_date)
        AS line_no,
    strftime(booking_date, '%d.%m.%Y;')
        || replace(coalesce(sum(debit), 0) || ';' || coalesce(sum(credit), 0), '.', ',') AS line_text
FROM valid_downloads
GROUP BY branch, account_no, sub_account, downloaded_at, booking_date
UNION ALL
SELECT DISTINCT branch, account_no, sub_account, downloaded_at, 1, 'Buchungstag;Soll;Haben' FROM valid_downloads
