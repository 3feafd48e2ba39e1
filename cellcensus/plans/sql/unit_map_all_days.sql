WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/,
counts AS (
    SELECT u.lau_id, e.date, count(DISTINCT e.user_id) AS n
    FROM stored_events e JOIN cell_units u USING (cell_id) GROUP BY ALL
)
SELECT units.lau_id, units.lau_name, d.date, coalesce(counts.n, 0) AS unique_user_count
FROM units CROSS JOIN (SELECT DISTINCT date FROM stored_events) d
LEFT JOIN counts ON counts.lau_id = units.lau_id AND counts.date = d.date
