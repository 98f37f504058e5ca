-- Due receivers for every day of 2024-03-01 to 2024-04-30.
WITH days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2024-03-01', DATE '2024-05-01', INTERVAL 1 DAY) t(d)), cand AS (
  SELECT d.as_of, r.person_id, r.given_name, m.last_arrival_date AS arrival_date
  FROM days d JOIN move_history m ON m.last_arrival_date BETWEEN d.as_of - 30 AND d.as_of - 21
  JOIN residents r ON r.person_id = m.person_id
  WHERE m.move_out_date = DATE '9999-12-31' AND m.muni_code = '0751' AND r.is_missing = 0 AND r.death_date IS NULL AND r.age >= 18 AND r.origin_code <> 'DK'
), hist AS (
  SELECT person_id, move_in_date, ROW_NUMBER() OVER w AS rn, LAG(muni_code) OVER w AS prev_muni, LAG(street_code) OVER w AS prev_street
  FROM move_history WHERE person_id IN (SELECT person_id FROM cand)
  WINDOW w AS (PARTITION BY person_id ORDER BY move_in_date NULLS FIRST, move_out_date NULLS FIRST, muni_code NULLS FIRST, street_code NULLS FIRST, recorded_at NULLS FIRST, last_arrival_date NULLS FIRST)
), recv AS (
  SELECT c.as_of, c.person_id, c.given_name, c.arrival_date FROM cand c JOIN hist h ON h.person_id = c.person_id AND h.move_in_date = c.arrival_date
  WHERE h.rn > 1 AND h.prev_muni IS NOT NULL AND h.prev_muni NOT IN (SELECT muni_code FROM municipalities WHERE is_domestic) AND h.prev_street IS NOT NULL AND h.prev_street NOT IN ('9901', '9902')
)
SELECT * FROM recv
