SELECT * FROM (
    SELECT *, 'own' AS origin FROM category_rules
    UNION ALL
    SELECT *, 'default' FROM default_rules ANTI JOIN category_rules USING (sub_account)
)
WHERE sub_account IN (SELECT sub_account FROM ledger_bookings)
