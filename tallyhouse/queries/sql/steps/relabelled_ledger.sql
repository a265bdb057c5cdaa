-- Bookings of sub-accounts with a sound rule file, with their category before and after the edit.
WITH edited_keywords AS (SELECT *, unnest(keywords) AS keyword FROM file_rules)
SELECT * RENAME (category AS old_category),
    coalesce((
        SELECT arg_min(k.category, k.priority) FROM edited_keywords k
        WHERE k.sub_account = b.sub_account AND contains(b.match_text, k.keyword)
    ), 'no cat.') AS new_category
FROM labelled_ledger b
WHERE sub_account IN (SELECT sub_account FROM checked_rule_files WHERE status = 'ok')
