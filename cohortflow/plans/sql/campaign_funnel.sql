-- Per day: candidates, receivers and receivers by outcome, each day on its own.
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
), per_check AS (
  SELECT person_id, checked_at,
         CASE WHEN COUNT(*) = COUNT(is_registered) AND BOOL_AND(is_registered) THEN TRUE
              WHEN COUNT(*) = COUNT(is_registered) AND NOT BOOL_OR(is_registered) THEN FALSE END AS is_registered
  FROM registrations WHERE service = 'digitalpost' GROUP BY 1, 2
),
ans AS (
  SELECT k.person_id, k.as_of, p.is_registered FROM (SELECT DISTINCT person_id, as_of FROM recv) k
  JOIN per_check p ON p.person_id = k.person_id AND p.checked_at < CAST(k.as_of + 1 AS TIMESTAMP)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY k.person_id, k.as_of ORDER BY p.checked_at DESC) = 1
),
sent AS (SELECT DISTINCT reference FROM ledger WHERE queue_name = 'welcome' AND status = 'DONE'),
ref AS (SELECT *, sha256(person_id || given_name) AS reference FROM recv),
numbered AS (
  SELECT ref.*, s.reference IS NOT NULL AS is_sent, a.is_registered,
         ROW_NUMBER() OVER (PARTITION BY ref.as_of, ref.reference ORDER BY ref.arrival_date DESC) AS k
  FROM ref LEFT JOIN sent s ON s.reference = ref.reference LEFT JOIN ans a ON a.person_id = ref.person_id AND a.as_of = ref.as_of
), run AS (
  SELECT as_of, person_id, given_name, arrival_date, reference, CASE WHEN reference IS NULL THEN 'invalid' WHEN is_sent OR k > 1 THEN 'already_sent'
            WHEN is_registered = FALSE THEN 'not_registered' WHEN is_registered IS NULL THEN 'deferred' ELSE 'send' END AS outcome FROM numbered
), cand_all AS (
  SELECT d.as_of FROM days d JOIN move_history m ON m.last_arrival_date BETWEEN d.as_of - 30 AND d.as_of - 21
  JOIN residents r ON r.person_id = m.person_id
  WHERE m.move_out_date = DATE '9999-12-31' AND m.muni_code = '0751'
),
c AS (SELECT as_of, COUNT(*) AS candidates FROM cand_all GROUP BY 1),
o AS (SELECT as_of, COUNT(*) AS receivers,
        COUNT(*) FILTER (WHERE outcome = 'invalid') AS invalid, COUNT(*) FILTER (WHERE outcome = 'already_sent') AS already_sent,
        COUNT(*) FILTER (WHERE outcome = 'not_registered') AS not_registered, COUNT(*) FILTER (WHERE outcome = 'deferred') AS deferred,
        COUNT(*) FILTER (WHERE outcome = 'send') AS send
      FROM run GROUP BY 1)
SELECT days.as_of, COALESCE(c.candidates, 0) AS candidates, COALESCE(o.receivers, 0) AS receivers, COALESCE(o.invalid, 0) AS invalid,
       COALESCE(o.already_sent, 0) AS already_sent, COALESCE(o.not_registered, 0) AS not_registered,
       COALESCE(o.deferred, 0) AS deferred, COALESCE(o.send, 0) AS send
FROM days LEFT JOIN c USING (as_of) LEFT JOIN o USING (as_of)
