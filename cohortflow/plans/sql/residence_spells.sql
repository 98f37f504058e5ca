-- Runs of consecutive rows in one municipality per person.
WITH d AS (SELECT DISTINCT * FROM move_history),
flags AS (
  SELECT *, CASE WHEN ROW_NUMBER() OVER w = 1 OR (LAG(muni_code) OVER w IS DISTINCT FROM muni_code) THEN 1 ELSE 0 END AS brk,
         ROW_NUMBER() OVER w AS pos
  FROM d WINDOW w AS (PARTITION BY person_id ORDER BY move_in_date NULLS FIRST, move_out_date NULLS FIRST, muni_code NULLS FIRST, street_code NULLS FIRST, recorded_at NULLS FIRST, last_arrival_date NULLS FIRST)
), runs AS (SELECT *, SUM(brk) OVER (PARTITION BY person_id ORDER BY pos) AS spell_no FROM flags)
SELECT person_id, CAST(spell_no AS INTEGER) AS spell_no, ANY_VALUE(muni_code) AS muni_code, arg_min(move_in_date, pos) AS spell_start,
       arg_max(move_out_date, pos) AS spell_end, CAST(COUNT(*) AS INTEGER) AS moves
FROM runs GROUP BY person_id, spell_no
