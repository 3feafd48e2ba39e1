WITH /*accepted_raw*/
SELECT date, user_id, count(DISTINCT cell_id) AS location_count FROM accepted_raw GROUP BY date, user_id
