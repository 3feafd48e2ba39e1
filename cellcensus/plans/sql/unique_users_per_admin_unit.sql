WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/
SELECT u.lau_id, u.lau_name, e.date, count(DISTINCT e.user_id) AS unique_user_count
FROM stored_events e JOIN cell_units u USING (cell_id)
GROUP BY u.lau_id, u.lau_name, e.date
