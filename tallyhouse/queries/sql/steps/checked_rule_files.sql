-- Each rule file with its status and its rules in written order.
-- DuckDB's JSON reader allows trailing commas, NaN and Infinity, so these are looked for outside strings.
WITH documents AS (
    SELECT file_name, nullif(regexp_extract(file_name, '^KatMap(\d\d)\.json$', 1), '') AS sub_account,
        CASE WHEN json_valid(content)
            AND NOT regexp_matches(regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN content END AS document
    FROM rule_files
),
members AS (
    SELECT file_name, entry.key AS category, min(entry.id) AS place, arg_max(entry.value, entry.id) AS body
    FROM documents, json_each(document) entry
    GROUP BY ALL
),
listed AS (
    SELECT file_name,
        bool_and(coalesce(
            json_type(body, '$.Stichworte') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(body, '$.Stichworte[*]')), false
        )) AS is_shaped,
        list({
            category: category,
            is_income: CASE WHEN json_type(body, '$.Einnahme') = 'BOOLEAN' THEN (body ->> '$.Einnahme')::BOOLEAN END,
            keywords: body ->> '$.Stichworte[*]'
        } ORDER BY place) AS rules
    FROM members
    GROUP BY file_name
)
SELECT file_name, sub_account,
    CASE
        WHEN sub_account IS NULL THEN 'ignored'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) <> 'OBJECT' OR NOT is_shaped THEN 'bad_shape'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN coalesce(rules, []) END AS rules
FROM documents LEFT JOIN listed USING (file_name)
