SELECT branch, year_month, direction, category, count(*) AS bookings,
    count(DISTINCT (branch, account_no, sub_account)) AS accounts, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM labelled_ledger
GROUP BY CUBE (branch, year_month), ROLLUP (direction, category)
HAVING count(*) > 0
