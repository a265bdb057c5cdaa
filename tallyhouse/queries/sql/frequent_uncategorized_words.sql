WITH open_bookings AS (
    SELECT *, count(*) OVER (PARTITION BY sub_account) AS uncategorized FROM booking_words WHERE category = 'no cat.'
)
SELECT sub_account, word, count(*) AS estimated_bookings, uncategorized
FROM (SELECT *, unnest(words) AS word FROM open_bookings)
GROUP BY sub_account, word, uncategorized
HAVING count(*) * 100 >= uncategorized
