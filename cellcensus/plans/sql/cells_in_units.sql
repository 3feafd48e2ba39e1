WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/
SELECT cell_id, lau_id, lau_name FROM cell_units
