WITH rules AS (
    FROM file_rules
    UNION ALL BY NAME
    FROM default_rules ANTI JOIN checked_rule_files USING (sub_account)
),
keywords AS (SELECT *, unnest(keywords) AS keyword FROM rules),
described AS (
    SELECT *,
        CASE WHEN debit IS NOT NULL THEN 'Ausgabe' ELSE 'Einnahme' END AS direction,
        concat_ws(' | ', coalesce(booking_type, 'nan'), coalesce(counterparty, 'nan'), coalesce(purpose, 'nan'))
            AS match_text,
        strftime(booking_date, '%Y/%m') AS year_month,
        coalesce(debit, credit) AS amount
    FROM merged_lines
    WHERE sub_account NOT IN (SELECT sub_account FROM checked_rule_files WHERE status LIKE 'bad%')
),
categorized AS (
    SELECT *, coalesce((
        SELECT arg_min(k.category, k.priority) FROM keywords k
        WHERE k.sub_account = b.sub_account AND contains(b.match_text, k.keyword)
    ), 'no cat.') AS category
    FROM described b
)
SELECT branch, account_no, sub_account, year_month, direction, category,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
    (coalesce(opening_balance, 0) + sum(sum(coalesce(debit, 0)) + sum(coalesce(credit, 0)))
        OVER (PARTITION BY branch, account_no, sub_account))::DECIMAL(28, 2) AS closing_balance
FROM categorized LEFT JOIN opening_balances USING (branch, account_no, sub_account)
GROUP BY branch, account_no, sub_account, year_month, direction, category, opening_balance
