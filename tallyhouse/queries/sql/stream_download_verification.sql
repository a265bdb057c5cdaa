WITH listings AS (
    SELECT branch, account_no, sub_account, booking_date, file_path, downloaded_at,
        coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debit_sum, coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit_sum
    FROM valid_lines
    WHERE kind = 'download'
    GROUP BY ALL
)
SELECT branch, account_no, sub_account, booking_date, count(*) OVER same_day AS file_count,
    count(DISTINCT (debit_sum, credit_sum)) OVER same_day = 1 AS sums_agree, debit_sum, credit_sum, downloaded_at
FROM listings
WINDOW same_day AS (PARTITION BY branch, account_no, sub_account, booking_date)
QUALIFY row_number() OVER (same_day ORDER BY downloaded_at DESC, file_path) = 1
