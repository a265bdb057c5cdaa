SELECT refund.booking_id AS refund_id, payment.booking_id AS payment_id, branch, account_no, sub_account,
    counterparty, refund.booking_date AS refund_date, (refund.booking_date - payment.booking_date)::INT AS lag_days,
    refund.credit AS amount
FROM ledger_bookings refund JOIN ledger_bookings payment USING (branch, account_no, sub_account, counterparty)
WHERE refund.debit IS NULL AND refund.credit > 0 AND payment.debit = -refund.credit AND lag_days BETWEEN 0 AND 60
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY lag_days, payment_id DESC) = 1
