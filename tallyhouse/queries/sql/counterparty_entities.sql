WITH RECURSIVE uses AS (
    SELECT DISTINCT counterparty, nullif(iban, '') AS iban, nullif(creditor_id, '') AS creditor_id
    FROM ledger_bookings
    WHERE counterparty IS NOT NULL
),
links AS (
    SELECT a.counterparty AS name, b.counterparty AS neighbour FROM uses a JOIN uses b USING (iban)
    UNION
    SELECT a.counterparty, b.counterparty FROM uses a JOIN uses b USING (creditor_id)
),
reach AS (
    SELECT counterparty, counterparty AS name FROM uses
    UNION
    SELECT counterparty, neighbour FROM reach JOIN links USING (name)
)
SELECT counterparty, entity, entity_names, bookings,
    (sum(bookings) OVER (PARTITION BY entity))::BIGINT AS entity_bookings
FROM (SELECT counterparty, min(name) AS entity, count(*) AS entity_names FROM reach GROUP BY ALL)
JOIN (SELECT counterparty, count(*) AS bookings FROM ledger_bookings GROUP BY ALL) USING (counterparty)
