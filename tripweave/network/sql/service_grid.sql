-- uses: stop_positions, stg_stop_times
SELECT floor(stop_lat * 100)::INTEGER AS cell_y, floor(stop_lon * 100)::INTEGER AS cell_x,
    count(DISTINCT stop_id) AS stops,
    count(DISTINCT stop_id) FILTER (trip_id IS NOT NULL) AS served_stops,
    count(DISTINCT trip_id) AS trips,
    count(DISTINCT route_id) AS routes
FROM stop_positions LEFT JOIN stg_stop_times USING (stop_id) LEFT JOIN raw_trips USING (trip_id)
GROUP BY ALL
