-- One delivery day (the earliest) checked against its own batch and the stored plan.
WITH first_day AS (SELECT min(make_date(year, month, day)) AS d FROM raw_events),
day_rows AS (
    SELECT cell_id, latitude, longitude,
           CAST(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}.*)?$', 1), ''),
                             '%Y-%m-%d') AS DATE) AS date
    FROM raw_cells WHERE make_date(year, month, day) = (SELECT d FROM first_day)
),
batch AS (SELECT cell_id, count(*) AS n FROM day_rows WHERE cell_id IS NOT NULL GROUP BY cell_id)
SELECT r.cell_id, r.latitude, r.longitude, r.date,
       list_filter([
           CASE WHEN r.cell_id IS NULL THEN 'cell_id null' END,
           CASE WHEN r.latitude IS NULL THEN 'latitude null' END,
           CASE WHEN r.longitude IS NULL THEN 'longitude null' END,
           CASE WHEN r.date IS NULL THEN 'date null' END,
           CASE WHEN length(r.cell_id) > 255 THEN 'cell_id too long' END,
           CASE WHEN b.n >= 2 THEN 'cell_id repeated in batch' END,
           CASE WHEN r.cell_id IN (SELECT cell_id FROM stored_cells) THEN 'cell_id already stored' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM day_rows r LEFT JOIN batch b ON r.cell_id = b.cell_id
