SELECT e.id, e.user_id, e.cell_id, e."timestamp", e.date, c.latitude, c.longitude
FROM stored_events e JOIN stored_cells c ON e.cell_id = c.cell_id
