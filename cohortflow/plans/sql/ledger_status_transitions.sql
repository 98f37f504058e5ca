-- Status changes per queue, in each element's (seq, updated_at, status) order.
WITH d AS (SELECT DISTINCT * FROM ledger),
t AS (SELECT queue_name, LAG(status) OVER (PARTITION BY queue_name, element_id ORDER BY seq, updated_at, status) AS from_status, status AS to_status FROM d)
SELECT queue_name, from_status, to_status, COUNT(*) AS transitions FROM t GROUP BY 1, 2, 3
