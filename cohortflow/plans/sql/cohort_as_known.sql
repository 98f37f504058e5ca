-- Who was due a letter on each day from 2024-03-01 to 2024-04-30, by what was known then and by what is known now.
WITH asked AS (
  SELECT CAST(d AS DATE) AS as_of, view FROM range(DATE '2024-03-01', DATE '2024-05-01', INTERVAL 1 DAY) t(d), (VALUES ('then'), ('now')) v(view)
), moves AS (
  SELECT DISTINCT as_of, view, person_id, move_in_date, muni_code, street_code
  FROM move_history JOIN asked ON move_in_date <= as_of AND (view = 'now' OR recorded_at < as_of + INTERVAL 1 DAY)
), prev AS (
  SELECT *, ROW_NUMBER() OVER w AS rn, LAG(muni_code) OVER w AS prev_muni, LAG(street_code) OVER w AS prev_street, LEAD(move_in_date) OVER w AS next_in
  FROM moves WINDOW w AS (PARTITION BY as_of, view, person_id ORDER BY move_in_date, muni_code NULLS FIRST, street_code NULLS FIRST)
), entries AS (
  SELECT as_of, view, person_id, MAX(move_in_date) AS arrival_date FROM prev
  WHERE muni_code = '0751' AND (rn = 1 OR prev_muni IS NULL OR prev_muni <> '0751') GROUP BY 1, 2, 3
), cur AS (
  SELECT DISTINCT * FROM residents
  QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY updated_at DESC, given_name ASC NULLS LAST, age ASC NULLS LAST,
                             origin_code ASC NULLS LAST, is_missing ASC NULLS LAST, death_date ASC NULLS LAST) = 1
), due AS (
  SELECT DISTINCT e.* FROM entries e
  JOIN prev h ON h.as_of = e.as_of AND h.view = e.view AND h.person_id = e.person_id AND h.next_in IS NULL AND h.muni_code = '0751'
  JOIN prev a ON a.as_of = e.as_of AND a.view = e.view AND a.person_id = e.person_id AND a.move_in_date = e.arrival_date
   AND a.prev_muni NOT IN (SELECT muni_code FROM municipalities WHERE is_domestic) AND a.prev_street NOT IN ('9901', '9902')
  JOIN cur r ON r.person_id = e.person_id AND r.is_missing = 0 AND (r.death_date IS NULL OR r.death_date > e.as_of) AND r.age >= 18 AND r.origin_code <> 'DK'
  WHERE e.arrival_date BETWEEN e.as_of - 30 AND e.as_of - 21
)
SELECT as_of, person_id, MAX(arrival_date) FILTER (view = 'then') AS arrival_then, MAX(arrival_date) FILTER (view = 'now') AS arrival_now FROM due GROUP BY 1, 2
