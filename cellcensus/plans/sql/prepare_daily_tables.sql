WITH /*accepted_raw*/, /*plan_checks*/, /*units*/,
first_day AS (SELECT min(make_date(year, month, day)) AS d FROM raw_events)
SELECT 'events' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE ts IS NULL) AS null_time_count
FROM raw_checked WHERE make_date(year, month, day) = (SELECT d FROM first_day)
UNION ALL
SELECT 'cells', count(*), count(*) FILTER (WHERE date IS NULL)
FROM plan_rows WHERE delivery_day = (SELECT d FROM first_day)
UNION ALL
SELECT 'units', count(*), 0 FROM unit_checks
