-- Current row of every element of queue 'welcome'.
SELECT * EXCLUDE (rk) FROM (
  SELECT DISTINCT *, CASE status WHEN 'DONE' THEN 4 WHEN 'FAILED' THEN 3 WHEN 'IN_PROGRESS' THEN 2 WHEN 'NEW' THEN 1 ELSE 0 END AS rk FROM ledger WHERE queue_name = 'welcome'
) QUALIFY ROW_NUMBER() OVER (PARTITION BY element_id ORDER BY seq DESC, updated_at DESC, rk DESC) = 1
