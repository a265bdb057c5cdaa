WITH counts AS (
    SELECT sub_account, word, category, count(*) AS bookings
    FROM (SELECT *, unnest(words) AS word FROM booking_words)
    GROUP BY ALL
)
SELECT sub_account, word, category, bookings AS support,
    (sum(bookings) FILTER (category <> 'no cat.') OVER same_word)::BIGINT AS categorized,
    (sum(bookings) FILTER (category = 'no cat.') OVER same_word)::BIGINT AS uncategorized,
    support / categorized AS purity
FROM counts
WINDOW same_word AS (PARTITION BY sub_account, word)
QUALIFY category <> 'no cat.' AND uncategorized >= 1 AND support >= 5 AND support * 10 >= categorized * 9
