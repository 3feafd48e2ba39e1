-- EE boundary features with their rejection reasons, and the accepted units.
ee AS (
    SELECT properties.LAU_ID AS lau_id, properties.CNTR_CODE AS country_code, properties.LAU_NAME AS lau_name,
           geometry."type" AS gtype, geometry.coordinates AS coords
    FROM lau_features
    WHERE properties.CNTR_CODE = 'EE'
),
id_counts AS (
    SELECT lau_id, count(*) AS n FROM ee WHERE lau_id IS NOT NULL GROUP BY lau_id
),
parsed AS (
    SELECT ee.*, id_counts.n,
           CASE WHEN gtype = 'Polygon' THEN [json_transform(coords, '[[["DOUBLE"]]]')]
                WHEN gtype = 'MultiPolygon' THEN json_transform(coords, '[[[["DOUBLE"]]]]')
           END AS parts
    FROM ee LEFT JOIN id_counts USING (lau_id)
),
checked AS (
    SELECT *,
           parts IS NOT NULL
           AND len(list_filter(parts, lambda p: p IS NULL)) = 0
           AND len(list_filter(flatten(parts), lambda r: r IS NULL)) = 0
           AND len(list_filter(flatten(flatten(parts)),
                               lambda v: v IS NULL OR len(v) < 2 OR v[1] IS NULL OR v[2] IS NULL)) = 0
               AS parts_ok
    FROM parsed
),
unit_checks AS (
    SELECT *,
           list_filter([
               CASE WHEN lau_id IS NULL THEN 'lau_id null' END,
               CASE WHEN lau_name IS NULL THEN 'lau_name null' END,
               CASE WHEN length(lau_id) > 50 THEN 'lau_id too long' END,
               CASE WHEN length(lau_name) > 255 THEN 'lau_name too long' END,
               CASE WHEN n >= 2 THEN 'lau_id repeated' END,
               CASE WHEN (gtype IS NOT NULL OR coords IS NOT NULL)
                         AND NOT coalesce(gtype IN ('Polygon', 'MultiPolygon') AND parts_ok, false)
                    THEN 'geometry not areal' END,
               CASE WHEN coalesce(gtype IN ('Polygon', 'MultiPolygon') AND parts_ok, false)
                         AND len(list_filter(flatten(parts),
                                 lambda r: len(r) = 0 OR r[1][1] <> r[-1][1] OR r[1][2] <> r[-1][2])) > 0
                    THEN 'ring not closed' END
           ], lambda r: r IS NOT NULL) AS reasons
    FROM checked
),
units AS (
    SELECT lau_id, lau_name, CASE WHEN parts_ok THEN parts END AS parts
    FROM unit_checks WHERE len(reasons) = 0
)
