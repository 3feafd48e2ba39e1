WITH located_cells AS (SELECT cell_id, latitude, longitude FROM stored_cells),
/*cell_units*/
SELECT cell_id, CAST(count(*) AS INTEGER) AS unit_count, list_sort(list(lau_id)) AS lau_ids
FROM cell_units GROUP BY cell_id HAVING count(*) >= 2
