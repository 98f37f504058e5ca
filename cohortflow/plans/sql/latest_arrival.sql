-- Latest entry into the target city per person, derived from the moves.
WITH prev AS (
  SELECT person_id, move_in_date, muni_code, ROW_NUMBER() OVER w AS rn, LAG(muni_code) OVER w AS prev_muni_code
  FROM move_history WINDOW w AS (PARTITION BY person_id ORDER BY move_in_date NULLS FIRST, move_out_date NULLS FIRST, muni_code NULLS FIRST, street_code NULLS FIRST, recorded_at NULLS FIRST, last_arrival_date NULLS FIRST)
), entries AS (
  SELECT person_id, move_in_date FROM prev
  WHERE muni_code = '0751' AND (rn = 1 OR prev_muni_code IS NULL OR prev_muni_code <> '0751')
)
SELECT person_id, MAX(move_in_date) AS last_arrival_date FROM entries GROUP BY person_id
