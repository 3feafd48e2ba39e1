-- Positions by a recursive walk over each cell's days, without windows.
WITH RECURSIVE days AS (
    SELECT cell_id, make_date(year, month, day) AS d, count(*) AS n, any_value(latitude) AS lat, any_value(longitude) AS lon
    FROM raw_cells WHERE length(cell_id) <= 255 GROUP BY ALL
    HAVING count(*) = 1
),
listed AS (
    SELECT cell_id, d, lat, lon FROM days
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lon)
),
walk AS (
    SELECT cell_id, 1 AS version, latitude AS lat, longitude AS lon, CAST(NULL AS DATE) AS since FROM stored_cells
    UNION ALL
    SELECT l.cell_id, 1, l.lat, l.lon, l.d FROM listed l
    WHERE l.cell_id NOT IN (SELECT cell_id FROM stored_cells)
      AND l.d = (SELECT min(m.d) FROM listed m WHERE m.cell_id = l.cell_id)
    UNION ALL
    SELECT w.cell_id, w.version + 1, arg_min(l.lat, l.d), arg_min(l.lon, l.d), min(l.d)
    FROM walk w JOIN listed l ON l.cell_id = w.cell_id AND l.d > coalesce(w.since, DATE '0001-01-01')
                              AND (l.lat <> w.lat OR l.lon <> w.lon)
    GROUP BY w.cell_id, w.version
)
SELECT w.cell_id, w.version, w.lat AS latitude, w.lon AS longitude, w.since AS valid_from,
       CAST(n.since - INTERVAL 1 DAY AS DATE) AS valid_to
FROM walk w LEFT JOIN walk n ON n.cell_id = w.cell_id AND n.version = w.version + 1
