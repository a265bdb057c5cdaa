WITH blocked AS (
    SELECT this.sub_account, this.priority, this.keyword, this.category,
        min(earlier.priority) AS blocker_priority,
        first(earlier.category ORDER BY earlier.priority) AS blocker_category,
        first(earlier.keyword ORDER BY earlier.priority, earlier.place) AS blocker_keyword,
        CASE WHEN bool_or(earlier.keyword = this.keyword) THEN 'repeated' ELSE 'shadowed' END AS conflict_kind
    FROM rule_keywords this JOIN rule_keywords earlier USING (sub_account)
    WHERE earlier.priority < this.priority AND contains(this.keyword, earlier.keyword)
    GROUP BY ALL
)
SELECT blocked.*, count(booking_id) AS bookings
FROM blocked LEFT JOIN keyword_hits USING (sub_account, priority, keyword)
GROUP BY ALL
