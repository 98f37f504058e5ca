-- History rows that pass the interval rules.
SELECT * FROM move_history WHERE regexp_full_match(person_id, '[0-9]{10}') AND move_out_date >= move_in_date
  AND (muni_code IS NULL OR regexp_full_match(muni_code, '[0-9]{4}')) AND (street_code IS NULL OR regexp_full_match(street_code, '[0-9]{4}'))
