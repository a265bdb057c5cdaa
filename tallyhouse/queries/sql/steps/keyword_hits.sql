-- One row per booking and keyword that matches it.
SELECT b.* EXCLUDE (category), k.* EXCLUDE (sub_account)
FROM labelled_ledger b
JOIN rule_keywords k ON k.sub_account = b.sub_account AND contains(b.match_text, k.keyword)
