SELECT booking_id, branch, account_no, sub_account,
    arg_min(category, priority) AS category, list(category ORDER BY priority)[2:] AS rivals
FROM (
    SELECT booking_id, branch, account_no, sub_account, category, min(priority) AS priority
    FROM keyword_hits
    GROUP BY ALL
)
GROUP BY booking_id, branch, account_no, sub_account
HAVING count(*) > 1
