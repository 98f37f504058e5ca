-- Snapshot rows that pass the basic rules.
SELECT * FROM residents WHERE regexp_full_match(person_id, '[0-9]{10}') AND (is_missing IS NULL OR is_missing IN (0, 1))
  AND (age IS NULL OR age BETWEEN 0 AND 130)
