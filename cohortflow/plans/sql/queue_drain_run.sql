-- Up to 500 waiting 'welcome' elements, oldest first, with their claim sequence.
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM ledger WHERE queue_name = 'welcome')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY element_id ORDER BY seq DESC, updated_at DESC) = 1
)
SELECT element_id, reference, created_at, seq + 1 AS claim_seq FROM cur WHERE status = 'NEW' ORDER BY created_at, element_id LIMIT 500
