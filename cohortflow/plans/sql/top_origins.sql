-- Per year, the ten origin codes with most arrivals from abroad.
WITH prev AS (
  SELECT person_id, move_in_date, muni_code, recorded_at,
         LAG(muni_code) OVER w AS prev_muni_code, LAG(street_code) OVER w AS prev_street_code
  FROM move_history WINDOW w AS (PARTITION BY person_id ORDER BY move_in_date NULLS FIRST, move_out_date NULLS FIRST, muni_code NULLS FIRST, street_code NULLS FIRST, recorded_at NULLS FIRST, last_arrival_date NULLS FIRST)
), arrivals AS (
  SELECT person_id, move_in_date, prev_muni_code, prev_street_code, recorded_at FROM prev
  WHERE muni_code = '0751' AND prev_muni_code IS NOT NULL AND prev_muni_code NOT IN (SELECT muni_code FROM municipalities WHERE is_domestic)
), counts AS (
  SELECT CAST(year(move_in_date) AS INTEGER) AS year, prev_muni_code, COUNT(*) AS arrivals FROM arrivals GROUP BY 1, 2
), ranked AS (
  SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY arrivals DESC, prev_muni_code ASC) AS INTEGER) AS rank, prev_muni_code, arrivals FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
