-- One row per move with the latest recording, intervals re-derived from the next move.
WITH moves AS (SELECT person_id, move_in_date, muni_code, street_code, MAX(recorded_at) AS recorded_at FROM move_history GROUP BY 1, 2, 3, 4)
SELECT person_id, move_in_date,
       COALESCE(LEAD(move_in_date) OVER (PARTITION BY person_id ORDER BY move_in_date NULLS FIRST, muni_code NULLS FIRST, street_code NULLS FIRST), DATE '9999-12-31') AS move_out_date,
       muni_code, street_code, recorded_at
FROM moves
