SELECT date, user_id, count(DISTINCT cell_id) AS location_count
FROM stored_events GROUP BY date, user_id
