-- The ledger with its five derived columns.
SELECT *,
    coalesce((
        SELECT arg_min(k.category, k.priority) FROM rule_keywords k
        WHERE k.sub_account = b.sub_account AND contains(b.match_text, k.keyword)
    ), 'no cat.') AS category
FROM (
    SELECT *,
        CASE WHEN debit IS NOT NULL THEN 'Ausgabe' ELSE 'Einnahme' END AS direction,
        concat_ws(' | ', coalesce(booking_type, 'nan'), coalesce(counterparty, 'nan'), coalesce(purpose, 'nan'))
            AS match_text,
        strftime(booking_date, '%Y/%m') AS year_month,
        coalesce(debit, credit) AS amount
    FROM ledger_bookings
) b
