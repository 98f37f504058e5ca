-- Elements IN_PROGRESS for more than 24 hours before 2024-04-01.
WITH cur AS (
SELECT * EXCLUDE (rk) FROM (
  SELECT DISTINCT *, CASE status WHEN 'DONE' THEN 4 WHEN 'FAILED' THEN 3 WHEN 'IN_PROGRESS' THEN 2 WHEN 'NEW' THEN 1 ELSE 0 END AS rk FROM ledger
) QUALIFY ROW_NUMBER() OVER (PARTITION BY queue_name, element_id ORDER BY seq DESC, updated_at DESC, rk DESC) = 1
)
SELECT queue_name, element_id, reference, updated_at, (epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(updated_at)) / 3600000000.0 AS hours_stuck
FROM cur WHERE status = 'IN_PROGRESS' AND (epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(updated_at)) / 3600000000.0 > 24
