-- Registered with hex ids: the stored ids include bytes that are not UTF-8.
SELECT strftime(date, '%Y-%m-%d') AS date, lower(hex(user_id)) AS user_id, count(DISTINCT cell_id) AS location_count
FROM stored_events GROUP BY date, user_id
