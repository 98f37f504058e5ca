-- References that two or more distinct (person_id, given_name) pairs hash to.
WITH refs AS (SELECT DISTINCT sha256(person_id || given_name) AS reference, person_id, given_name FROM residents WHERE given_name IS NOT NULL)
SELECT reference, COUNT(*) AS pairs, COUNT(DISTINCT person_id) AS persons FROM refs GROUP BY reference HAVING COUNT(*) >= 2
