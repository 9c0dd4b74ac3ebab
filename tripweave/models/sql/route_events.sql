-- Every route with each of its trips and their stop times; repeated ids multiply the rows.
-- uses: stg_routes, stg_trips, stg_stop_times
SELECT * EXCLUDE (loaded_at)
FROM stg_routes
LEFT JOIN stg_trips USING (route_id)
LEFT JOIN stg_stop_times USING (trip_id)
