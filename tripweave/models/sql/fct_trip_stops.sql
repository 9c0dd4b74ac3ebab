-- uses: stg_stop_times, stg_stops, stg_trips, stg_routes
SELECT * EXCLUDE (loaded_at, service_id, route_type)
FROM stg_stop_times
LEFT JOIN stg_stops USING (stop_id)
LEFT JOIN stg_trips USING (trip_id)
LEFT JOIN stg_routes USING (route_id)
