-- Latest registration answer per person and channel.
WITH per_check AS (
  SELECT person_id, service, checked_at,
         CASE WHEN COUNT(*) = COUNT(is_registered) AND BOOL_AND(is_registered) THEN TRUE
              WHEN COUNT(*) = COUNT(is_registered) AND NOT BOOL_OR(is_registered) THEN FALSE END AS is_registered
  FROM registrations GROUP BY 1, 2, 3
), status AS (
  SELECT person_id, service, is_registered, checked_at FROM per_check
  QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id, service ORDER BY checked_at DESC) = 1
)
SELECT * FROM status
