-- Distinct residents per municipality for every day of 2024-01-01 to 2024-04-30.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-05-01', INTERVAL 1 DAY) t(d))
SELECT days.day, m.muni_code, COUNT(DISTINCT m.person_id) AS residents
FROM days JOIN move_history m ON m.move_in_date <= days.day AND days.day < m.move_out_date
WHERE m.muni_code IS NOT NULL GROUP BY 1, 2
