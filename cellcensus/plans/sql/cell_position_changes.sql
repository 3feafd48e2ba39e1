SELECT r.cell_id, make_date(r.year, r.month, r.day) AS delivery_day,
       s.latitude AS stored_latitude, s.longitude AS stored_longitude,
       min([r.latitude, r.longitude])[1] AS plan_latitude,
       min([r.latitude, r.longitude])[2] AS plan_longitude
FROM raw_cells r JOIN stored_cells s ON r.cell_id = s.cell_id
WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND isfinite(r.latitude) AND isfinite(r.longitude)
  AND (r.latitude <> s.latitude OR r.longitude <> s.longitude)
GROUP BY 1, 2, 3, 4
