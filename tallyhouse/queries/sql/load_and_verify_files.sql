WITH sums AS (
    SELECT file_path, count(*) AS valid_rows, sum(debit) AS debit_sum, sum(credit) AS credit_sum,
        min(booking_date) AS first_day, max(booking_date) AS last_day
    FROM valid_lines
    GROUP BY file_path
),
rejects AS (SELECT file_path, count(reject_reason) AS rejected_rows FROM typed_lines GROUP BY file_path)
SELECT file_path, branch, account_no, sub_account, kind, len(header)::INT AS column_count, header_ok,
    coalesce(valid_rows, 0) AS valid_rows, coalesce(rejected_rows, 0) AS rejected_rows,
    coalesce(debit_sum, 0)::DECIMAL(28, 2) AS debit_sum, coalesce(credit_sum, 0)::DECIMAL(28, 2) AS credit_sum,
    first_day, last_day
FROM opened_files LEFT JOIN sums USING (file_path) LEFT JOIN rejects USING (file_path)
