-- Daily receipts by outcome and error kind.
SELECT CAST(received_at AS DATE) AS day, outcome, error_kind, COUNT(*) AS receipts, COUNT(DISTINCT element_id) AS elements
FROM (SELECT DISTINCT * FROM send_receipts) GROUP BY 1, 2, 3
