-- Reachable share of eligible adults by age band.
WITH per_check AS (
  SELECT person_id, service, checked_at,
         CASE WHEN COUNT(*) = COUNT(is_registered) AND BOOL_AND(is_registered) THEN TRUE
              WHEN COUNT(*) = COUNT(is_registered) AND NOT BOOL_OR(is_registered) THEN FALSE END AS is_registered
  FROM registrations WHERE service = 'digitalpost' GROUP BY 1, 2, 3
), status AS (
  SELECT person_id, service, is_registered, checked_at FROM per_check
  QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id, service ORDER BY checked_at DESC) = 1
),
cur AS (
  SELECT DISTINCT * FROM residents
  QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY updated_at DESC, given_name ASC NULLS LAST, age ASC NULLS LAST,
                             origin_code ASC NULLS LAST, is_missing ASC NULLS LAST, death_date ASC NULLS LAST) = 1
)
SELECT CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 65 THEN '45-64' ELSE '65+' END AS age_band,
       COUNT(*) AS persons, COUNT(*) FILTER (WHERE s.is_registered) AS registered,
       COUNT(*) FILTER (WHERE NOT s.is_registered) AS not_registered, COUNT(*) FILTER (WHERE s.is_registered IS NULL) AS unknown
FROM cur c LEFT JOIN status s USING (person_id)
WHERE c.is_missing = 0 AND c.death_date IS NULL AND c.age >= 18 AND c.origin_code <> 'DK'
GROUP BY 1
