SELECT sub_account, year_month, count(*) AS bookings, count(*) FILTER (category = 'no cat.') AS uncategorized,
    coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS volume,
    coalesce(sum(abs(amount)) FILTER (category = 'no cat.'), 0)::DECIMAL(28, 2) AS uncategorized_volume,
    uncategorized / bookings AS booking_share,
    uncategorized_volume::DOUBLE / nullif(volume, 0)::DOUBLE AS volume_share
FROM labelled_ledger
GROUP BY sub_account, year_month
