WITH first_day AS (SELECT min(make_date(year, month, day)) AS d FROM raw_events)
SELECT 'raw_events' AS dataset, make_date(year, month, day) AS delivery_day, count(*) AS row_count
FROM raw_events WHERE make_date(year, month, day) = (SELECT d FROM first_day) GROUP BY 2
UNION ALL
SELECT 'raw_cells', make_date(year, month, day), count(*)
FROM raw_cells WHERE make_date(year, month, day) = (SELECT d FROM first_day) GROUP BY 2
