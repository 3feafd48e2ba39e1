SELECT e.date, count(*) AS event_count,
       count(*) FILTER (WHERE c.cell_id IS NULL) AS unknown_count,
       count(DISTINCT e.cell_id) FILTER (WHERE c.cell_id IS NULL) AS unknown_cell_count
FROM stored_events e LEFT JOIN stored_cells c ON e.cell_id = c.cell_id
GROUP BY e.date
