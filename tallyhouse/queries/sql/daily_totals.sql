SELECT branch, account_no, sub_account, booking_date, count(*) AS bookings,
    coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debit_sum, coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit_sum
FROM ledger_bookings
GROUP BY ALL
