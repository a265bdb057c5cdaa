SELECT booking_id, branch, account_no, sub_account, category, keyword, direction,
    CASE is_income WHEN true THEN 'Einnahme' WHEN false THEN 'Ausgabe' END AS rule_direction, amount
FROM keyword_hits
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY priority, place) = 1 AND direction <> rule_direction
