-- One row per rule and distinct keyword.
SELECT sub_account, priority, category, is_income, keyword, min(place) AS place
FROM (SELECT *, unnest(keywords) AS keyword, generate_subscripts(keywords, 1) AS place FROM category_rules)
WHERE keyword IS NOT NULL
GROUP BY ALL
