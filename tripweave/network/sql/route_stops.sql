SELECT DISTINCT route_id, stop_id
FROM raw_trips JOIN raw_stop_times USING (trip_id)
WHERE route_id IS NOT NULL AND stop_id IS NOT NULL
