-- History codes missing from the code list, with their use.
SELECT muni_code, COUNT(*) AS rows, COUNT(DISTINCT person_id) AS persons, MIN(move_in_date) AS first_seen, MAX(move_in_date) AS last_seen
FROM move_history WHERE muni_code IS NOT NULL AND muni_code NOT IN (SELECT muni_code FROM municipalities) GROUP BY muni_code
