-- Raw events with their reasons, and the accepted ones: ISO-8601 times only (no zone is UTC, offsets applied,
-- a date alone is midnight), non-null user and cell, cell id at most 255 characters.
raw_parsed AS (
    SELECT r.*,
           CASE
               WHEN regexp_full_match(r."timestamp", '\d{4}-\d{2}-\d{2}')
                   THEN CAST(try_cast(r."timestamp" AS DATE) AS TIMESTAMP)
               WHEN regexp_full_match(r."timestamp",
                        '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
                   THEN timezone('UTC', try_cast(r."timestamp" AS TIMESTAMPTZ))
               WHEN regexp_full_match(r."timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                   THEN try_cast(r."timestamp" AS TIMESTAMP)
           END AS ts
    FROM raw_events r
),
raw_checked AS (
    SELECT *, CAST(ts AS DATE) AS ts_date,
           list_filter([
               CASE WHEN user_id IS NULL THEN 'user_id null' END,
               CASE WHEN cell_id IS NULL THEN 'cell_id null' END,
               CASE WHEN ts IS NULL THEN 'timestamp null' END,
               CASE WHEN length(cell_id) > 255 THEN 'cell_id too long' END
           ], lambda r: r IS NOT NULL) AS reasons
    FROM raw_parsed
),
accepted_raw AS (
    SELECT user_id, cell_id, ts AS "timestamp", ts_date AS date, year, month, day
    FROM raw_checked
    WHERE len(reasons) = 0
)
