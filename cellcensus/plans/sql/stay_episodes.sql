-- A stay starts at a time in the unit whose previous time is not in it, and lasts to the last time before one that is not.
WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/,
seen AS (
    SELECT DISTINCT e.user_id, e."timestamp" AS t, u.lau_id FROM stored_events e JOIN cell_units u USING (cell_id)
),
times AS (
    SELECT user_id, t, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS before FROM (SELECT DISTINCT user_id, t FROM seen)
),
marked AS (
    SELECT s.*, CASE WHEN p.t IS NULL THEN 1 ELSE 0 END AS starts
    FROM seen s JOIN times n USING (user_id, t)
    LEFT JOIN seen p ON p.user_id = s.user_id AND p.lau_id = s.lau_id AND p.t = n.before
),
stays AS (SELECT *, sum(starts) OVER (PARTITION BY user_id, lau_id ORDER BY t) AS stay FROM marked)
SELECT user_id, lau_id, min(t) AS start_time, max(t) AS end_time, count(*) AS sighting_count
FROM stays GROUP BY user_id, lau_id, stay
