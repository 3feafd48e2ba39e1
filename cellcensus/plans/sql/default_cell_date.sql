SELECT cell_id, latitude, longitude, DATE '2024-11-04' AS date FROM raw_cells
