SELECT * FROM raw_stops WHERE stop_id IS NOT NULL
