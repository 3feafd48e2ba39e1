-- Every delivered plan row with its reasons. A cell id is stored on the first
-- delivery day that lists it exactly once with all fields present and within
-- limits, unless the stored plan has it; later rows are already stored.
plan_rows AS (
    SELECT cell_id, latitude, longitude,
           CAST(try_strptime(nullif(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}.*)?$', 1), ''),
                             '%Y-%m-%d') AS DATE) AS date,
           make_date(year, month, day) AS delivery_day
    FROM raw_cells
),
plan_batch AS (
    SELECT cell_id, delivery_day, count(*) AS n FROM plan_rows WHERE cell_id IS NOT NULL GROUP BY ALL
),
plan_first AS (
    SELECT p.cell_id, min(p.delivery_day) AS accepted_day
    FROM plan_rows p JOIN plan_batch b USING (cell_id, delivery_day)
    WHERE b.n = 1 AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND p.date IS NOT NULL
      AND length(p.cell_id) <= 255 AND p.cell_id NOT IN (SELECT cell_id FROM stored_cells)
    GROUP BY p.cell_id
),
plan_checked AS (
    SELECT p.*,
           list_filter([
               CASE WHEN p.cell_id IS NULL THEN 'cell_id null' END,
               CASE WHEN p.latitude IS NULL THEN 'latitude null' END,
               CASE WHEN p.longitude IS NULL THEN 'longitude null' END,
               CASE WHEN p.date IS NULL THEN 'date null' END,
               CASE WHEN length(p.cell_id) > 255 THEN 'cell_id too long' END,
               CASE WHEN b.n >= 2 THEN 'cell_id repeated in batch' END,
               CASE WHEN p.cell_id IN (SELECT cell_id FROM stored_cells) OR f.accepted_day < p.delivery_day
                    THEN 'cell_id already stored' END
           ], lambda r: r IS NOT NULL) AS reasons
    FROM plan_rows p
    LEFT JOIN plan_batch b ON p.cell_id = b.cell_id AND p.delivery_day = b.delivery_day
    LEFT JOIN plan_first f ON p.cell_id = f.cell_id
)
