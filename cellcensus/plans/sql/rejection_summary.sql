WITH /*accepted_raw*/, /*plan_checks*/, /*units*/,
rejected AS (
    SELECT make_date(year, month, day) AS delivery_day, 'events' AS table_name, unnest(reasons) AS reason
    FROM raw_checked
    UNION ALL
    SELECT delivery_day, 'cells', unnest(reasons) FROM plan_checked
    UNION ALL
    SELECT CAST(NULL AS DATE), 'units', unnest(reasons) FROM unit_checks
)
SELECT delivery_day, table_name, reason, count(*) AS rejected_count FROM rejected GROUP BY ALL
