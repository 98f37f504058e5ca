-- Per reference of queue 'welcome': sent at all, and in how many elements.
SELECT reference, BOOL_OR(status = 'DONE') AS sent, COUNT(DISTINCT element_id) AS elements FROM ledger WHERE queue_name = 'welcome' GROUP BY reference
