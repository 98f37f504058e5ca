-- References DONE in two or more elements of a queue.
SELECT queue_name, reference, COUNT(DISTINCT element_id) AS done_elements, MIN(updated_at) AS first_done
FROM ledger WHERE status = 'DONE' GROUP BY 1, 2 HAVING COUNT(DISTINCT element_id) >= 2
