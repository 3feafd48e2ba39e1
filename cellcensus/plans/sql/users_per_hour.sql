SELECT date_trunc('hour', "timestamp") AS hour, count(DISTINCT user_id) AS user_count
FROM stored_events GROUP BY 1
