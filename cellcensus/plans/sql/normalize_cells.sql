WITH /*plan_checks*/
SELECT cell_id, latitude, longitude, date FROM plan_rows
