-- Elements whose ledger status and receipts disagree.
WITH r AS (SELECT element_id, BOOL_OR(outcome = 'ACCEPTED') AS accepted FROM (SELECT DISTINCT * FROM send_receipts) GROUP BY 1),
l AS (SELECT element_id, BOOL_OR(status = 'DONE') AS done FROM ledger GROUP BY 1)
SELECT r.element_id, 'accepted_not_done' AS issue FROM r LEFT JOIN l USING (element_id) WHERE r.accepted AND NOT COALESCE(l.done, FALSE)
UNION ALL
SELECT l.element_id, 'done_without_receipt' FROM l LEFT JOIN r USING (element_id) WHERE l.done AND NOT COALESCE(r.accepted, FALSE)
UNION ALL
SELECT r.element_id, 'unknown_element' FROM r LEFT JOIN l USING (element_id) WHERE l.element_id IS NULL
