-- Everything held about each person as one timeline.
WITH people AS (SELECT DISTINCT person_id, sha256(person_id || given_name) AS reference FROM residents WHERE given_name IS NOT NULL)
SELECT person_id, updated_at AS at, 'name' AS kind, given_name AS item, NULL AS detail FROM residents
UNION SELECT person_id, CAST(move_in_date AS TIMESTAMP), 'move', muni_code, street_code FROM move_history
UNION SELECT person_id, checked_at, 'lookup', service, COALESCE(CAST(is_registered AS VARCHAR), 'unknown') FROM registrations
UNION SELECT person_id, updated_at, 'letter', element_id, status FROM ledger JOIN people USING (reference)
UNION SELECT person_id, received_at, 'receipt', element_id, outcome FROM send_receipts JOIN ledger USING (element_id) JOIN people USING (reference)
