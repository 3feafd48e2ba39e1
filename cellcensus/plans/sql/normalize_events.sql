WITH /*accepted_raw*/
SELECT user_id, cell_id, ts AS "timestamp", ts_date AS date FROM raw_checked
