-- The reference of every named snapshot row.
SELECT person_id, given_name, sha256(person_id || given_name) AS reference FROM residents WHERE given_name IS NOT NULL
