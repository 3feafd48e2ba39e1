-- Counts of a load of the earliest delivery day onto the stored tables.
WITH /*accepted_raw*/, /*units*/,
first_day AS (SELECT min(make_date(year, month, day)) AS d FROM raw_events),
day_cells AS (
    SELECT cell_id, latitude, longitude,
           CAST(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}.*)?$', 1), ''),
                             '%Y-%m-%d') AS DATE) AS date
    FROM raw_cells WHERE make_date(year, month, day) = (SELECT d FROM first_day)
),
batch AS (SELECT cell_id, count(*) AS n FROM day_cells WHERE cell_id IS NOT NULL GROUP BY cell_id),
cell_ok AS (
    SELECT c.cell_id IS NOT NULL AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.date IS NOT NULL
           AND length(c.cell_id) <= 255 AND b.n = 1 AND c.cell_id NOT IN (SELECT cell_id FROM stored_cells) AS ok
    FROM day_cells c LEFT JOIN batch b ON c.cell_id = b.cell_id
),
ev AS (SELECT len(reasons) = 0 AS ok FROM raw_checked WHERE make_date(year, month, day) = (SELECT d FROM first_day))
SELECT 'mobile_network_events' AS table_name, count(*) AS read_count, count(*) FILTER (WHERE ok) AS loaded_count,
       count(*) FILTER (WHERE NOT ok) AS rejected_count FROM ev
UNION ALL
SELECT 'mobile_network_cells', count(*), count(*) FILTER (WHERE coalesce(ok, false)),
       count(*) FILTER (WHERE NOT coalesce(ok, false)) FROM cell_ok
UNION ALL
SELECT 'local_admin_units', count(*), count(*) FILTER (WHERE len(reasons) = 0),
       count(*) FILTER (WHERE len(reasons) > 0) FROM unit_checks
