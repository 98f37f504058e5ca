-- People registered now after an earlier 'not registered' answer.
WITH per_check AS (
  SELECT person_id, service, checked_at,
         CASE WHEN COUNT(*) = COUNT(is_registered) AND BOOL_AND(is_registered) THEN TRUE
              WHEN COUNT(*) = COUNT(is_registered) AND NOT BOOL_OR(is_registered) THEN FALSE END AS is_registered
  FROM registrations GROUP BY 1, 2, 3
), status AS (
  SELECT person_id, service, is_registered, checked_at FROM per_check
  QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id, service ORDER BY checked_at DESC) = 1
), rows AS (SELECT * FROM registrations WHERE service = 'digitalpost'),
last_false AS (SELECT person_id, MAX(checked_at) AS lf FROM rows WHERE is_registered = FALSE GROUP BY 1)
SELECT s.person_id, MIN(r.checked_at) AS registered_since
FROM status s JOIN last_false f USING (person_id) JOIN rows r ON r.person_id = s.person_id AND r.is_registered AND r.checked_at > f.lf
WHERE s.service = 'digitalpost' AND s.is_registered
GROUP BY s.person_id
