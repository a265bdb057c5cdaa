SELECT sent.booking_id AS sent_id, received.booking_id AS received_id, branch, account_no,
    sent.sub_account AS from_sub_account, received.sub_account AS to_sub_account, sent.booking_date AS sent_date,
    (received.booking_date - sent.booking_date)::INT AS lag_days, received.credit AS amount
FROM ledger_bookings sent JOIN ledger_bookings received USING (branch, account_no)
WHERE sent.debit < 0 AND received.debit IS NULL AND received.credit = -sent.debit
    AND sent.sub_account <> received.sub_account AND lag_days BETWEEN 0 AND 5
QUALIFY row_number() OVER (PARTITION BY sent_id ORDER BY lag_days, received_id) = 1
    AND row_number() OVER (PARTITION BY received_id ORDER BY lag_days, sent_id) = 1
