WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/,
outside AS (
    SELECT cell_id, x, y FROM cell_xy WHERE cell_id NOT IN (SELECT cell_id FROM cell_units)
),
shares AS (
    SELECT o.*, e.*, (x2 - x1) AS dx, (y2 - y1) AS dy,
           CASE WHEN x1 = x2 AND y1 = y2 THEN 0
                ELSE greatest(0, least(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) ^ 2 + (y2 - y1) ^ 2))) END AS t
    FROM outside o, edges e
),
distances AS (
    SELECT cell_id, lau_id, lau_name, min(sqrt((x1 + t * dx - x) ^ 2 + (y1 + t * dy - y) ^ 2)) AS distance
    FROM shares GROUP BY ALL
),
best AS (SELECT cell_id, min(distance) AS distance_m FROM distances GROUP BY cell_id)
SELECT cell_id, min(lau_id) AS lau_id, arg_min(lau_name, lau_id) AS lau_name, any_value(distance_m) AS distance_m
FROM distances JOIN best USING (cell_id)
WHERE distance <= distance_m + 0.001
GROUP BY cell_id
