-- People with two or more distinct open addresses.
WITH open AS (SELECT DISTINCT person_id, move_in_date, muni_code, street_code FROM move_history WHERE move_out_date = DATE '9999-12-31')
SELECT person_id, COUNT(*) AS open_addresses, MAX(move_in_date) AS latest_open_move_in FROM open GROUP BY person_id HAVING COUNT(*) >= 2
