SELECT strftime(date_trunc('hour', "timestamp"), '%Y-%m-%d %H:%M:%S') AS hour, count(*) AS event_count
FROM stored_events GROUP BY 1
