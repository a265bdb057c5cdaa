WITH old_cells AS (
    SELECT branch, account_no, sub_account, year_month, direction, old_category AS category,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS old_amount
    FROM relabelled_ledger
    GROUP BY ALL
),
new_cells AS (
    SELECT branch, account_no, sub_account, year_month, direction, new_category AS category,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS new_amount
    FROM relabelled_ledger
    GROUP BY ALL
)
SELECT branch, account_no, sub_account, year_month, direction, category,
    CASE WHEN old_amount IS NULL THEN 'insert' WHEN new_amount IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    old_amount, new_amount
FROM old_cells FULL JOIN new_cells USING (branch, account_no, sub_account, year_month, direction, category)
WHERE old_amount IS DISTINCT FROM new_amount
