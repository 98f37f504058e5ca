-- Distinct elements reaching DONE per queue and hour.
SELECT queue_name, date_trunc('hour', updated_at) AS window_start, COUNT(DISTINCT element_id) AS done
FROM ledger WHERE status = 'DONE' GROUP BY 1, 2
