SELECT branch, account_no, sub_account, category, year_month, spent, active_months,
    median::DOUBLE AS median_spent, spent::DOUBLE / median::DOUBLE AS ratio
FROM (
    SELECT *, -amount AS spent, count(*) OVER series AS active_months,
        median(-amount::DECIMAL(30, 3)) OVER series AS median
    FROM monthly_cells
    WHERE direction = 'Ausgabe' AND amount < 0
    WINDOW series AS (PARTITION BY branch, account_no, sub_account, category)
)
WHERE active_months >= 6 AND spent >= 3 * median
