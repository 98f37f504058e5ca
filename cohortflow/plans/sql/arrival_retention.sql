-- Per entry month, entrants still living in the target city 90 days later.
WITH prev AS (
  SELECT person_id, move_in_date, muni_code, ROW_NUMBER() OVER w AS rn, LAG(muni_code) OVER w AS prev_muni_code
  FROM move_history WINDOW w AS (PARTITION BY person_id ORDER BY move_in_date NULLS FIRST, move_out_date NULLS FIRST, muni_code NULLS FIRST, street_code NULLS FIRST, recorded_at NULLS FIRST, last_arrival_date NULLS FIRST)
), entries AS (
  SELECT person_id, move_in_date FROM prev
  WHERE muni_code = '0751' AND (rn = 1 OR prev_muni_code IS NULL OR prev_muni_code <> '0751')
), ent AS (SELECT DISTINCT person_id, move_in_date FROM entries),
kept AS (
  SELECT DISTINCT e.person_id, e.move_in_date FROM ent e JOIN move_history m ON m.person_id = e.person_id
  WHERE m.muni_code = '0751' AND m.move_in_date <= e.move_in_date + INTERVAL 90 DAY AND e.move_in_date + INTERVAL 90 DAY < m.move_out_date
)
SELECT CAST(date_trunc('month', e.move_in_date) AS DATE) AS entry_month, COUNT(*) AS entries, COUNT(k.person_id) AS retained,
       COUNT(k.person_id) / COUNT(*) AS share
FROM ent e LEFT JOIN kept k USING (person_id, move_in_date) GROUP BY 1
