-- Moves into the target city per day of recording.
SELECT date_trunc('day', recorded_at) AS window_start, COUNT(*) AS moves, COUNT(DISTINCT person_id) AS persons
FROM move_history WHERE muni_code = '0751' GROUP BY 1
