-- Rows that each store loses and keeps when everyone whose snapshot rows all have a date of death is erased.
WITH dead AS (SELECT person_id FROM residents GROUP BY 1 HAVING COUNT(*) = COUNT(death_date)),
refs AS (
  SELECT sha256(person_id || given_name) AS reference FROM residents WHERE given_name IS NOT NULL
  GROUP BY 1 HAVING BOOL_AND(person_id IN (SELECT person_id FROM dead))
), elements AS (SELECT element_id FROM ledger GROUP BY 1 HAVING BOOL_AND(reference IN (SELECT reference FROM refs))),
flags AS (
  SELECT 'residents' AS store, person_id IN (SELECT person_id FROM dead) AS gone FROM residents
  UNION ALL SELECT 'move_history', person_id IN (SELECT person_id FROM dead) FROM move_history
  UNION ALL SELECT 'registrations', person_id IN (SELECT person_id FROM dead) FROM registrations
  UNION ALL SELECT 'ledger', reference IN (SELECT reference FROM refs) FROM ledger
  UNION ALL SELECT 'send_receipts', element_id IN (SELECT element_id FROM elements) FROM send_receipts
)
SELECT store, COUNT(*) FILTER (gone) AS rows_erased, COUNT(*) FILTER (NOT gone) AS rows_kept FROM flags GROUP BY 1
