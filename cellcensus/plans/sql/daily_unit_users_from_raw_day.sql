WITH /*accepted_raw*/,
located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/
SELECT u.lau_id, u.lau_name, e.date, count(DISTINCT e.user_id) AS unique_user_count
FROM accepted_raw e JOIN cell_units u USING (cell_id)
WHERE make_date(e.year, e.month, e.day) = (SELECT min(make_date(year, month, day)) FROM raw_events)
GROUP BY u.lau_id, u.lau_name, e.date
