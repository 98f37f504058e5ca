-- Per person, unordered pairs of distinct stays that share a day (stays covering no day never do).
WITH stays AS (SELECT DISTINCT person_id, move_in_date, move_out_date, muni_code, street_code FROM move_history WHERE move_out_date > move_in_date),
numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY person_id) AS k FROM stays)
SELECT a.person_id, COUNT(*) AS overlap_pairs FROM numbered a JOIN numbered b ON a.person_id = b.person_id AND a.k < b.k
WHERE a.move_in_date < b.move_out_date AND b.move_in_date < a.move_out_date
GROUP BY a.person_id
