WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/,
stays AS (
    SELECT e.user_id, u.lau_id, count(DISTINCT e.date) AS days, count(DISTINCT date_trunc('hour', e."timestamp")) AS hours
    FROM stored_events e JOIN cell_units u USING (cell_id) GROUP BY ALL
),
homes AS (
    SELECT user_id, lau_id FROM stays
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY days DESC, hours DESC, lau_id) = 1
)
SELECT u.lau_id, u.lau_name, f.properties.POP_2023 AS population,
       (SELECT count(*) FROM homes h WHERE h.lau_id = u.lau_id) AS home_user_count
FROM units u JOIN lau_features f ON f.properties.LAU_ID = u.lau_id AND f.properties.CNTR_CODE = 'EE'
