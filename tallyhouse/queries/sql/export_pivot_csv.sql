WITH months AS (SELECT DISTINCT branch, account_no, sub_account, year_month FROM monthly_cells),
labels AS (SELECT DISTINCT branch, account_no, sub_account, direction, category FROM monthly_cells),
rendered AS (
    SELECT branch, account_no, sub_account, direction, category,
        concat_ws(';', direction,
            CASE WHEN regexp_matches(category, '[;"]') THEN '"' || replace(category, '"', '""') || '"'
                ELSE category END,
            string_agg(coalesce(replace(amount::VARCHAR, '.', ','), ''), ';' ORDER BY year_month)
        ) AS line_text
    FROM labels
    JOIN months USING (branch, account_no, sub_account)
    LEFT JOIN monthly_cells USING (branch, account_no, sub_account, year_month, direction, category)
    GROUP BY branch, account_no, sub_account, direction, category
)
SELECT branch, account_no, sub_account,
    1 + row_number() OVER (PARTITION BY branch, account_no, sub_account ORDER BY direction, category) AS line_no,
    line_text
FROM rendered
WHERE NOT regexp_matches(line_text, '[\r\n]|[^\x00-\xFF]')
UNION ALL
SELECT branch, account_no, sub_account, 1, 'Aus_Ein;Kategorie;' || string_agg(year_month, ';' ORDER BY year_month)
FROM months
GROUP BY branch, account_no, sub_account
