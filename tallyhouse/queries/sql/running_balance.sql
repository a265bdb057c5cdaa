SELECT booking_id, branch, account_no, sub_account, booking_date, row_number() OVER so_far AS sequence_no,
    (coalesce(debit, 0)::DECIMAL(28, 2) + coalesce(credit, 0))::DECIMAL(28, 2) AS movement,
    (coalesce(opening_balance, 0) + sum(movement) OVER so_far)::DECIMAL(28, 2) AS balance
FROM ledger_bookings LEFT JOIN opening_balances USING (branch, account_no, sub_account)
WINDOW so_far AS (PARTITION BY branch, account_no, sub_account ORDER BY booking_date, booking_id)
