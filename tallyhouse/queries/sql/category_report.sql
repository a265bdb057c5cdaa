WITH rules AS (
    FROM category_rules
    UNION ALL
    FROM default_rules ANTI JOIN category_rules USING (sub_account)
),
keywords AS (SELECT *, unnest(keywords) AS keyword FROM rules),
categorized AS (
    SELECT * EXCLUDE (category), coalesce((
        SELECT arg_min(k.category, k.priority) FROM keywords k
        WHERE k.sub_account = b.sub_account AND contains(b.match_text, k.keyword)
    ), 'no cat.') AS category
    FROM labelled_ledger b
)
SELECT branch, account_no, sub_account, year(booking_date)::INT AS booking_year, direction, category,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 1))::DECIMAL(28, 2) AS m01,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 2))::DECIMAL(28, 2) AS m02,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 3))::DECIMAL(28, 2) AS m03,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 4))::DECIMAL(28, 2) AS m04,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 5))::DECIMAL(28, 2) AS m05,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 6))::DECIMAL(28, 2) AS m06,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 7))::DECIMAL(28, 2) AS m07,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 8))::DECIMAL(28, 2) AS m08,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 9))::DECIMAL(28, 2) AS m09,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 10))::DECIMAL(28, 2) AS m10,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 11))::DECIMAL(28, 2) AS m11,
    (sum(coalesce(amount, 0)) FILTER (month(booking_date) = 12))::DECIMAL(28, 2) AS m12
FROM categorized
GROUP BY ALL
