WITH spans AS (
    SELECT branch, account_no, sub_account, downloaded_at, min(booking_date) AS first_day, max(booking_date) AS last_day
    FROM valid_downloads
    GROUP BY ALL
),
unlisted AS (
    SELECT * FROM ranked_copies
    QUALIFY count(downloaded_at) OVER (
        PARTITION BY branch, account_no, sub_account,
            booking_date, value_date, booking_type, counterparty, purpose, iban, bic, creditor_id,
            debit, credit, currency
    ) = 0
)
SELECT booking_id, branch, account_no, sub_account, booking_date, coalesce(debit, credit) AS amount,
    count(*) AS covering_downloads
FROM unlisted JOIN spans USING (branch, account_no, sub_account)
WHERE first_day < booking_date AND booking_date < last_day
GROUP BY ALL
