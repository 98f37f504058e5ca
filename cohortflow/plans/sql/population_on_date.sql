-- Distinct residents per municipality on 2024-03-31.
SELECT muni_code, COUNT(DISTINCT person_id) AS residents FROM move_history
WHERE muni_code IS NOT NULL AND move_in_date <= DATE '2024-03-31' AND DATE '2024-03-31' < move_out_date GROUP BY muni_code
