-- The unit-day counts after each delivery day, counted anew over all that was loaded by then, where they differ from the day before.
WITH /*accepted_raw*/, /*plan_checks*/,
located_cells AS (
    SELECT cell_id, latitude, longitude FROM stored_cells
    UNION ALL
    SELECT cell_id, latitude, longitude FROM plan_checked WHERE len(reasons) = 0
),
/*cell_units*/,
days AS (
    SELECT DATE '0001-01-01' AS d
    UNION SELECT make_date(year, month, day) FROM raw_events
    UNION SELECT make_date(year, month, day) FROM raw_cells
),
events AS (
    SELECT user_id, cell_id, date, DATE '0001-01-01' AS d FROM stored_events
    UNION ALL
    SELECT user_id, cell_id, date, make_date(year, month, day) FROM accepted_raw
),
placed AS (
    SELECT DISTINCT e.user_id, e.date, u.lau_id, u.lau_name, greatest(e.d, coalesce(p.delivery_day, e.d)) AS d
    FROM events e JOIN cell_units u USING (cell_id)
    LEFT JOIN plan_checked p ON p.cell_id = e.cell_id AND len(p.reasons) = 0
),
counts AS (
    SELECT days.d, lau_id, lau_name, date, count(DISTINCT user_id) AS n FROM days JOIN placed ON placed.d <= days.d GROUP BY ALL
),
changes AS (
    SELECT d, lau_id, lau_name, date, coalesce(lag(n) OVER (PARTITION BY lau_id, date ORDER BY d), 0) AS old_n, n FROM counts
)
SELECT d AS delivery_day, lau_id, lau_name, date, old_n AS old_count, n AS new_count
FROM changes WHERE old_n <> n AND d > DATE '0001-01-01'
