SELECT trip_id, stop_id, stop_sequence, * EXCLUDE (trip_id, stop_id, stop_sequence)
FROM raw_stop_times
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
