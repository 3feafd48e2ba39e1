SELECT strftime(date_trunc('hour', "timestamp"), '%Y-%m-%d %H:%M:%S') AS hour, count(DISTINCT user_id) AS user_count
FROM stored_events GROUP BY 1
