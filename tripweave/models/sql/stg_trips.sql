SELECT trip_id, * EXCLUDE (trip_id) FROM raw_trips WHERE trip_id IS NOT NULL
