-- Moves between each user's consecutive times inside units, unit by unit.
WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/,
seen AS (
    SELECT DISTINCT e.date, e.user_id, e."timestamp" AS t, u.lau_id FROM stored_events e JOIN cell_units u USING (cell_id)
),
times AS (
    SELECT date, user_id, t, lead(t) OVER (PARTITION BY date, user_id ORDER BY t) AS next_t
    FROM (SELECT DISTINCT date, user_id, t FROM seen)
),
pairs AS (
    SELECT s.date, s.user_id, s.t, s.next_t, a.lau_id AS a, b.lau_id AS b
    FROM times s JOIN seen a ON a.date = s.date AND a.user_id = s.user_id AND a.t = s.t
                 JOIN seen b ON b.date = s.date AND b.user_id = s.user_id AND b.t = s.next_t
)
SELECT p.date, p.a AS from_lau_id, p.b AS to_lau_id, count(DISTINCT p.user_id) AS user_count
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.date = p.date AND x.user_id = p.user_id AND x.t = p.t AND x.lau_id = p.b)
  AND NOT EXISTS (SELECT 1 FROM seen x WHERE x.date = p.date AND x.user_id = p.user_id AND x.t = p.next_t AND x.lau_id = p.a)
GROUP BY ALL
