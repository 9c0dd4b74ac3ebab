-- uses: stg_routes, stg_stops, stg_trips, stg_stop_times
SELECT finding, record_id, count(*) AS row_count
FROM (
    SELECT 'unknown_route' AS finding, route_id AS record_id
    FROM stg_trips ANTI JOIN stg_routes USING (route_id)
    UNION ALL SELECT 'unknown_trip', trip_id FROM stg_stop_times ANTI JOIN stg_trips USING (trip_id)
    UNION ALL SELECT 'unknown_stop', stop_id FROM stg_stop_times ANTI JOIN stg_stops USING (stop_id)
    UNION ALL SELECT 'unused_route', route_id FROM stg_routes ANTI JOIN stg_trips USING (route_id)
    UNION ALL SELECT 'unused_trip', trip_id FROM stg_trips ANTI JOIN stg_stop_times USING (trip_id)
    UNION ALL SELECT 'unused_stop', stop_id FROM stg_stops ANTI JOIN stg_stop_times USING (stop_id)
)
WHERE record_id IS NOT NULL
GROUP BY ALL
