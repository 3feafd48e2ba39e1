WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/
SELECT units.lau_id, units.lau_name, count(cell_units.cell_id) AS cell_count
FROM units LEFT JOIN cell_units ON units.lau_id = cell_units.lau_id
GROUP BY units.lau_id, units.lau_name
