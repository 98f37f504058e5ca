-- Current row of every (queue, element).
SELECT queue_name, element_id, reference, status, data, message, created_at, updated_at, seq FROM (
SELECT * EXCLUDE (rk) FROM (
  SELECT DISTINCT *, CASE status WHEN 'DONE' THEN 4 WHEN 'FAILED' THEN 3 WHEN 'IN_PROGRESS' THEN 2 WHEN 'NEW' THEN 1 ELSE 0 END AS rk FROM ledger
) QUALIFY ROW_NUMBER() OVER (PARTITION BY queue_name, element_id ORDER BY seq DESC, updated_at DESC, rk DESC) = 1
)
