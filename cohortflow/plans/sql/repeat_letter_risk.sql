-- People with both a sent and an unsent reference.
WITH refs AS (SELECT DISTINCT person_id, sha256(person_id || given_name) AS reference FROM residents WHERE given_name IS NOT NULL),
sent AS (SELECT DISTINCT reference FROM ledger WHERE queue_name = 'welcome' AND status = 'DONE'),
per AS (SELECT person_id, COUNT(*) AS "references", COUNT(s.reference) AS sent_references FROM refs LEFT JOIN sent s USING (reference) GROUP BY 1)
SELECT * FROM per WHERE sent_references >= 1 AND sent_references < "references"
