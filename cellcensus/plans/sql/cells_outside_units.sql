WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/
SELECT c.cell_id, p.x, p.y
FROM stored_cells c LEFT JOIN cell_xy p USING (cell_id)
WHERE c.cell_id NOT IN (SELECT cell_id FROM cell_units)
