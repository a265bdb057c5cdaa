WITH cells AS (SELECT *, strptime(year_month, '%Y/%m') AS month FROM monthly_cells)
SELECT branch, account_no, sub_account, this.year_month, direction, category, this.amount,
    max(other.amount) FILTER (date_diff('month', other.month, this.month) = 1) AS previous_month,
    max(other.amount) FILTER (date_diff('month', other.month, this.month) = 12) AS previous_year,
    (sum(other.amount) FILTER (year(other.month) = year(this.month)))::DECIMAL(28, 2) AS year_to_date,
    (sum(other.amount) FILTER (date_diff('month', other.month, this.month) < 12))::DECIMAL(28, 2) AS trailing_year
FROM cells this JOIN cells other USING (branch, account_no, sub_account, direction, category)
WHERE other.month <= this.month
GROUP BY ALL
