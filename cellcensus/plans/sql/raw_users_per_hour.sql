WITH /*accepted_raw*/
SELECT date_trunc('hour', "timestamp") AS hour, count(DISTINCT user_id) AS user_count FROM accepted_raw GROUP BY 1
