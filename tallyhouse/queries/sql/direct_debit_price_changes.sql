WITH charges AS (
    SELECT booking_id, branch, account_no, sub_account, creditor_id, mandate_ref, booking_date, -debit AS price
    FROM ledger_bookings
    WHERE debit < 0 AND creditor_id IS NOT NULL AND mandate_ref IS NOT NULL
    QUALIFY booking_id = min(booking_id) OVER (
        PARTITION BY branch, account_no, sub_account, creditor_id, mandate_ref, booking_date
    )
)
SELECT * EXCLUDE (price), lag(price) OVER mandate AS old_price, price AS new_price,
    (new_price - old_price)::DOUBLE / old_price::DOUBLE AS relative_change
FROM charges
WINDOW mandate AS (PARTITION BY branch, account_no, sub_account, creditor_id, mandate_ref ORDER BY booking_date)
QUALIFY lag(price, 2) OVER mandate = old_price AND old_price <> price AND lead(price) OVER mandate = price
