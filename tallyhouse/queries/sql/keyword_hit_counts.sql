WITH hits AS (
    SELECT *, min(priority) OVER booking AS winner, count(*) OVER booking AS hit_count
    FROM keyword_hits
    WINDOW booking AS (PARTITION BY booking_id)
)
SELECT sub_account, priority, keyword, category, count(booking_id) AS matched,
    count(*) FILTER (priority = winner) AS won, count(*) FILTER (hit_count = 1) AS sole, max(booking_date) AS last_hit
FROM rule_keywords LEFT JOIN hits USING (sub_account, priority, keyword, category)
GROUP BY ALL
