SELECT user_id, cell_id, "timestamp", date, event_type, year, month, day FROM raw_events
WHERE make_date(year, month, day) = (SELECT min(make_date(year, month, day)) FROM raw_events)
