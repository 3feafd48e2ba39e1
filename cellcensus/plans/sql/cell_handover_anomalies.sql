-- Moves between each user's consecutive times, by the haversine distance of the two cells.
WITH placed AS (
    SELECT cell_id, latitude AS lat, longitude AS lon FROM stored_cells
    WHERE isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
seen AS (SELECT DISTINCT user_id, "timestamp" AS t, cell_id, lat, lon FROM stored_events JOIN placed USING (cell_id)),
times AS (
    SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS next_t FROM (SELECT DISTINCT user_id, t FROM seen)
),
moves AS (
    SELECT a.cell_id AS a, b.cell_id AS b,
           2 * 6371.0088 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) AS km,
           epoch(n.next_t - n.t) / 3600.0 AS hours
    FROM times n JOIN seen a USING (user_id, t) JOIN seen b ON b.user_id = n.user_id AND b.t = n.next_t
    WHERE a.cell_id <> b.cell_id
)
SELECT cell_id, count(*) AS move_count, count(*) FILTER (WHERE km > 70 + 1000 * hours) AS impossible_count
FROM (SELECT a AS cell_id, km, hours FROM moves UNION ALL SELECT b, km, hours FROM moves) GROUP BY cell_id
