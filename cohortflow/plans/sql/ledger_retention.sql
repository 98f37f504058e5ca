-- Ledger rows of elements aged at most 30 days on 2024-03-31.
WITH ages AS (SELECT element_id, DATE '2024-03-31' - MIN(CAST(created_at AS DATE)) AS age FROM ledger GROUP BY 1)
SELECT l.* FROM ledger l JOIN ages a USING (element_id) WHERE a.age <= 30
