WITH /*accepted_raw*/
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS event_count FROM accepted_raw GROUP BY 1
