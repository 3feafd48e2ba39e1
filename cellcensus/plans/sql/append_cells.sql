-- The stored plan after appending the earliest delivery day's accepted cells.
WITH first_day AS (SELECT min(make_date(year, month, day)) AS d FROM raw_events),
day_cells AS (
    SELECT cell_id, latitude, longitude,
           CAST(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}.*)?$', 1), ''),
                             '%Y-%m-%d') AS DATE) AS date
    FROM raw_cells WHERE make_date(year, month, day) = (SELECT d FROM first_day)
),
batch AS (SELECT cell_id, count(*) AS n FROM day_cells WHERE cell_id IS NOT NULL GROUP BY cell_id)
SELECT cell_id, latitude, longitude, date FROM stored_cells
UNION ALL
SELECT c.cell_id, c.latitude, c.longitude, c.date
FROM day_cells c JOIN batch b ON c.cell_id = b.cell_id
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.date IS NOT NULL
  AND length(c.cell_id) <= 255 AND b.n = 1 AND c.cell_id NOT IN (SELECT cell_id FROM stored_cells)
