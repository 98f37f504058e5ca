-- DONE references that no snapshot row hashes to.
SELECT DISTINCT queue_name, reference FROM ledger WHERE status = 'DONE'
  AND reference NOT IN (SELECT sha256(person_id || given_name) FROM residents WHERE given_name IS NOT NULL)
