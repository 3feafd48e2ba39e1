SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS event_count
FROM stored_events GROUP BY 1
