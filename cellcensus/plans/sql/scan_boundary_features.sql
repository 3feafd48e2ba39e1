WITH /*units*/
SELECT lau_id, country_code, lau_name, gtype AS geometry_type,
       CASE WHEN gtype IN ('Polygon', 'MultiPolygon') AND parts_ok THEN CAST(len(parts) AS INTEGER) END AS part_count,
       CASE WHEN gtype IN ('Polygon', 'MultiPolygon') AND parts_ok THEN CAST(len(flatten(parts)) AS INTEGER) END AS ring_count,
       CASE WHEN gtype IN ('Polygon', 'MultiPolygon') AND parts_ok THEN CAST(len(flatten(flatten(parts))) AS INTEGER) END
           AS vertex_count
FROM unit_checks
