WITH folded AS (
    SELECT text, regexp_replace(
        lower(text).replace('ä', 'ae').replace('ö', 'oe').replace('ü', 'ue').replace('ß', 'ss'), '[ \xA0]+', ' ', 'g'
    ) AS spelling
    FROM (SELECT match_text AS text FROM labelled_ledger UNION SELECT keyword FROM rule_keywords)
)
SELECT booking_id, branch, account_no, sub_account, k.category AS suggested_category, keyword
FROM (FROM labelled_ledger ANTI JOIN keyword_hits USING (booking_id))
JOIN folded booking_text ON booking_text.text = match_text
JOIN rule_keywords k USING (sub_account)
JOIN folded keyword_text ON keyword_text.text = keyword
WHERE contains(booking_text.spelling, keyword_text.spelling)
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY priority, place) = 1
