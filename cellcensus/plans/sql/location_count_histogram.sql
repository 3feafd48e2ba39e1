SELECT location_count, count(*) AS user_count
FROM (SELECT date, user_id, count(DISTINCT cell_id) AS location_count FROM stored_events GROUP BY ALL)
GROUP BY location_count
