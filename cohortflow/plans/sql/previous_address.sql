-- Every move with the municipality and street of the row before it in person order.
SELECT person_id, move_in_date, move_out_date, muni_code, street_code, recorded_at,
       LAG(muni_code) OVER w AS prev_muni_code, LAG(street_code) OVER w AS prev_street_code
FROM move_history
WINDOW w AS (PARTITION BY person_id ORDER BY move_in_date NULLS FIRST, move_out_date NULLS FIRST, muni_code NULLS FIRST, street_code NULLS FIRST, recorded_at NULLS FIRST, last_arrival_date NULLS FIRST)
