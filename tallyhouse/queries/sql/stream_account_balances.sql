SELECT branch, account_no, sub_account, count(*) AS bookings,
    (coalesce(max(opening_balance), 0) + coalesce(sum(debit), 0) + coalesce(sum(credit), 0))::DECIMAL(28, 2) AS balance,
    last(booking_id ORDER BY booking_date, booking_id) AS last_booking_id, max(booking_date) AS last_day,
    last(coalesce(debit, credit) ORDER BY booking_date, booking_id) AS last_amount
FROM ledger_bookings LEFT JOIN opening_balances USING (branch, account_no, sub_account)
GROUP BY ALL
