WITH /*accepted_raw*/, /*plan_checks*/,
located_cells AS (
    SELECT cell_id, latitude, longitude FROM stored_cells
    UNION ALL
    SELECT cell_id, latitude, longitude FROM plan_checked WHERE len(reasons) = 0
),
/*cell_units*/,
window_events AS (
    SELECT user_id, cell_id, date FROM stored_events
    UNION ALL
    SELECT user_id, cell_id, date FROM accepted_raw
)
SELECT u.lau_id, u.lau_name, e.date, count(DISTINCT e.user_id) AS unique_user_count
FROM window_events e JOIN cell_units u USING (cell_id)
GROUP BY u.lau_id, u.lau_name, e.date
