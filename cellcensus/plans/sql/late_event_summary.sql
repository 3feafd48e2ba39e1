WITH /*accepted_raw*/
SELECT make_date(year, month, day) AS delivery_day,
       CAST(make_date(year, month, day) - date AS INTEGER) AS lateness_days,
       count(*) AS event_count
FROM accepted_raw GROUP BY 1, 2
