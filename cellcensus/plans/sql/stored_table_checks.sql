SELECT 'mobile_network_events' AS table_name, 'null' AS "check",
       count(*) FILTER (WHERE id IS NULL OR user_id IS NULL OR cell_id IS NULL OR "timestamp" IS NULL OR date IS NULL)
           AS violation_count
FROM stored_events
UNION ALL
SELECT 'mobile_network_events', 'cell_id too long', count(*) FILTER (WHERE length(cell_id) > 255) FROM stored_events
UNION ALL
SELECT 'mobile_network_events', 'key repeated', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT id, count(*) AS n FROM stored_events WHERE id IS NOT NULL GROUP BY id)
UNION ALL
SELECT 'mobile_network_cells', 'null',
       count(*) FILTER (WHERE cell_id IS NULL OR latitude IS NULL OR longitude IS NULL OR date IS NULL)
FROM stored_cells
UNION ALL
SELECT 'mobile_network_cells', 'cell_id too long', count(*) FILTER (WHERE length(cell_id) > 255) FROM stored_cells
UNION ALL
SELECT 'mobile_network_cells', 'position out of range',
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                        AND (NOT isfinite(latitude) OR NOT isfinite(longitude)
                             OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180))
FROM stored_cells
UNION ALL
SELECT 'mobile_network_cells', 'key repeated', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT cell_id, count(*) AS n FROM stored_cells WHERE cell_id IS NOT NULL GROUP BY cell_id)
