-- Yearly origin-destination counts of moves with a preceding row.
WITH prev AS (
  SELECT move_in_date, muni_code, ROW_NUMBER() OVER w AS rn, LAG(muni_code) OVER w AS prev_muni_code
  FROM move_history WINDOW w AS (PARTITION BY person_id ORDER BY move_in_date NULLS FIRST, move_out_date NULLS FIRST, muni_code NULLS FIRST, street_code NULLS FIRST, recorded_at NULLS FIRST, last_arrival_date NULLS FIRST)
)
SELECT CAST(year(move_in_date) AS INTEGER) AS year, prev_muni_code AS from_muni, muni_code AS to_muni, COUNT(*) AS moves
FROM prev WHERE rn > 1 GROUP BY 1, 2, 3
