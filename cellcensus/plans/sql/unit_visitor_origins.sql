WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/,
seen AS (SELECT e.user_id, e.date, e."timestamp" AS t, u.lau_id FROM stored_events e JOIN cell_units u USING (cell_id)),
stays AS (
    SELECT user_id, lau_id, count(DISTINCT date) AS days, count(DISTINCT date_trunc('hour', t)) AS hours FROM seen GROUP BY ALL
),
homes AS (
    SELECT user_id, lau_id FROM stays
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY days DESC, hours DESC, lau_id) = 1
)
SELECT s.date, s.lau_id, h.lau_id AS home_lau_id, count(DISTINCT s.user_id) AS user_count
FROM seen s JOIN homes h USING (user_id) GROUP BY ALL
