WITH usage AS (
    SELECT sub_account, count(DISTINCT (branch, account_no)) AS accounts, count(*) AS bookings
    FROM ledger_bookings
    GROUP BY sub_account
)
SELECT file_name, status, sub_account, len(rules)::INT AS category_count,
    len(flatten([rule.keywords FOR rule IN rules]))::INT AS keyword_count,
    CASE WHEN status <> 'ignored' THEN coalesce(accounts, 0) END AS accounts,
    CASE WHEN status <> 'ignored' THEN coalesce(bookings, 0) END AS bookings
FROM checked_rule_files LEFT JOIN usage USING (sub_account)
