-- The rules that the sound rule files state.
SELECT sub_account, priority, rule.*
FROM (
    SELECT sub_account, generate_subscripts(rules, 1)::INT - 1 AS priority, unnest(rules) AS rule
    FROM checked_rule_files
)
