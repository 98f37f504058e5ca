-- Candidates of 2024-03-31 by the first rule that keeps them from a letter.
WITH cand AS (
  SELECT r.*, m.last_arrival_date AS arrival_date FROM residents r JOIN move_history m ON r.person_id = m.person_id
  WHERE m.move_out_date = DATE '9999-12-31' AND m.muni_code = '0751' AND m.last_arrival_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-10'
), hist AS (
  SELECT person_id, move_in_date, ROW_NUMBER() OVER w AS rn, LAG(muni_code) OVER w AS prev_muni, LAG(street_code) OVER w AS prev_street
  FROM move_history WHERE person_id IN (SELECT person_id FROM cand)
  WINDOW w AS (PARTITION BY person_id ORDER BY move_in_date NULLS FIRST, move_out_date NULLS FIRST, muni_code NULLS FIRST, street_code NULLS FIRST, recorded_at NULLS FIRST, last_arrival_date NULLS FIRST)
), tests AS (
  SELECT d.person_id, d.arrival_date,
         BOOL_OR(h.prev_muni IS NOT NULL AND h.prev_muni NOT IN (SELECT muni_code FROM municipalities WHERE is_domestic)) AS abroad,
         BOOL_OR(h.prev_muni IS NOT NULL AND h.prev_muni NOT IN (SELECT muni_code FROM municipalities WHERE is_domestic) AND h.prev_street IS NOT NULL AND h.prev_street NOT IN ('9901', '9902')) AS fixed
  FROM (SELECT DISTINCT person_id, arrival_date FROM cand) d JOIN hist h ON h.person_id = d.person_id AND h.move_in_date = d.arrival_date
  GROUP BY 1, 2
)
SELECT CASE WHEN c.is_missing IS NULL OR c.is_missing <> 0 THEN 'missing' WHEN c.death_date IS NOT NULL THEN 'dead'
            WHEN c.age IS NULL OR c.age < 18 THEN 'minor' WHEN c.origin_code IS NULL OR c.origin_code = 'DK' THEN 'home_origin'
            WHEN t.abroad IS NULL THEN 'no_arrival_move' WHEN NOT t.abroad THEN 'not_from_abroad' WHEN NOT t.fixed THEN 'no_fixed_address'
            ELSE 'receiver' END AS reason,
       COUNT(*) AS candidates
FROM cand c LEFT JOIN tests t ON t.person_id = c.person_id AND t.arrival_date = c.arrival_date
GROUP BY 1
