SELECT branch, account_no, sub_account, strftime(day, '%Y/%m') AS year_month,
    first(balance - movement ORDER BY day)::DECIMAL(28, 2) AS start_balance,
    coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debit_sum, coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit_sum,
    last(balance ORDER BY day)::DECIMAL(28, 2) AS end_balance, min(balance)::DECIMAL(28, 2) AS lowest_balance,
    sum(balance)::DOUBLE / count(*) AS average_balance
FROM calendar_balances
GROUP BY ALL
