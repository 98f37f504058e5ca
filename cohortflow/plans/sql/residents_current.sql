-- One current row per person.
WITH cur AS (
  SELECT DISTINCT * FROM residents
  QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY updated_at DESC, given_name ASC NULLS LAST, age ASC NULLS LAST,
                             origin_code ASC NULLS LAST, is_missing ASC NULLS LAST, death_date ASC NULLS LAST) = 1
)
SELECT * FROM cur
