-- Everyone due on 2024-03-31 by cleaned tables and derived arrivals, with the outcome of their letter.
WITH people AS (
  SELECT * FROM residents
  WHERE regexp_full_match(person_id, '[0-9]{10}') AND (is_missing IS NULL OR is_missing IN (0, 1)) AND (age IS NULL OR age BETWEEN 0 AND 130)
), cur AS (
  SELECT DISTINCT * FROM people
  QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY updated_at DESC, given_name ASC NULLS LAST, age ASC NULLS LAST,
                             origin_code ASC NULLS LAST, is_missing ASC NULLS LAST, death_date ASC NULLS LAST) = 1
), moves AS (
  SELECT DISTINCT person_id, move_in_date, muni_code, street_code FROM move_history
  WHERE regexp_full_match(person_id, '[0-9]{10}') AND move_out_date >= move_in_date
    AND (muni_code IS NULL OR regexp_full_match(muni_code, '[0-9]{4}')) AND (street_code IS NULL OR regexp_full_match(street_code, '[0-9]{4}'))
), prev AS (
  SELECT *, ROW_NUMBER() OVER w AS rn, LAG(muni_code) OVER w AS prev_muni, LAG(street_code) OVER w AS prev_street, LEAD(move_in_date) OVER w AS next_in
  FROM moves WINDOW w AS (PARTITION BY person_id ORDER BY move_in_date, muni_code NULLS FIRST, street_code NULLS FIRST)
), entries AS (
  SELECT person_id, MAX(move_in_date) AS arrival_date FROM prev WHERE muni_code = '0751' AND (rn = 1 OR prev_muni IS NULL OR prev_muni <> '0751') GROUP BY 1
), recv AS (
  SELECT DISTINCT r.person_id, r.given_name, e.arrival_date FROM entries e
  JOIN prev h ON h.person_id = e.person_id AND h.next_in IS NULL AND h.muni_code = '0751'
  JOIN prev a ON a.person_id = e.person_id AND a.move_in_date = e.arrival_date
   AND a.prev_muni NOT IN (SELECT muni_code FROM municipalities WHERE is_domestic) AND a.prev_street NOT IN ('9901', '9902')
  JOIN cur r ON r.person_id = e.person_id AND r.is_missing = 0 AND r.death_date IS NULL AND r.age >= 18 AND r.origin_code <> 'DK'
  WHERE e.arrival_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-10'
), per_check AS (
  SELECT person_id, checked_at,
         CASE WHEN COUNT(*) = COUNT(is_registered) AND BOOL_AND(is_registered) THEN TRUE
              WHEN COUNT(*) = COUNT(is_registered) AND NOT BOOL_OR(is_registered) THEN FALSE END AS is_registered
  FROM registrations WHERE service = 'digitalpost' GROUP BY 1, 2
),
ans AS (SELECT person_id, is_registered FROM per_check WHERE checked_at < TIMESTAMP '2024-04-01 00:00:00'
        QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY checked_at DESC) = 1),
sent AS (SELECT DISTINCT reference FROM ledger WHERE queue_name = 'welcome' AND status = 'DONE'),
ref AS (SELECT *, sha256(person_id || given_name) AS reference FROM recv),
numbered AS (
  SELECT ref.*, s.reference IS NOT NULL AS is_sent, a.is_registered,
         ROW_NUMBER() OVER (PARTITION BY ref.reference ORDER BY ref.arrival_date DESC) AS k
  FROM ref LEFT JOIN sent s ON s.reference = ref.reference LEFT JOIN ans a ON a.person_id = ref.person_id
), run AS (
  SELECT person_id, given_name, arrival_date, reference, CASE WHEN reference IS NULL THEN 'invalid' WHEN is_sent OR k > 1 THEN 'already_sent'
            WHEN is_registered = FALSE THEN 'not_registered' WHEN is_registered IS NULL THEN 'deferred' ELSE 'send' END AS outcome FROM numbered
)
SELECT * FROM run
