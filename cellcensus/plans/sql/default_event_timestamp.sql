SELECT user_id, cell_id, TIMESTAMP '2024-11-04 00:00:00' AS "timestamp", DATE '2024-11-04' AS date FROM raw_events
