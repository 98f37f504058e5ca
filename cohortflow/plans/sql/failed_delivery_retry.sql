-- Per element with receipts: attempts, decision and last error.
WITH r AS (SELECT DISTINCT * FROM send_receipts),
agg AS (
  SELECT element_id, CAST(COUNT(DISTINCT attempt) AS INTEGER) AS attempts, BOOL_OR(outcome = 'ACCEPTED') AS acc,
         BOOL_OR(error_kind = 'business') AS bus,
         arg_max(error_text, (attempt, received_at, receipt_id)) FILTER (WHERE outcome <> 'ACCEPTED') AS last_err
  FROM r GROUP BY 1
)
SELECT element_id, attempts,
       CASE WHEN acc THEN 'done' WHEN COALESCE(bus, FALSE) THEN 'failed_final' WHEN attempts >= 3 THEN 'exhausted' ELSE 'retry' END AS decision,
       CASE WHEN acc THEN NULL ELSE last_err END AS last_error
FROM agg
