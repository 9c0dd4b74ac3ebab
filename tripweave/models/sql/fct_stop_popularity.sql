-- uses: stg_stops, stg_stop_times, stg_trips
SELECT stg_stops.* EXCLUDE (loaded_at),
    count(trip_id) AS total_visits,
    count(DISTINCT route_id) AS routes_serving_stop,
    min(arrival_time) AS earliest_arrival,
    max(departure_time) AS latest_departure
FROM stg_stops
LEFT JOIN stg_stop_times USING (stop_id)
LEFT JOIN stg_trips USING (trip_id)
GROUP BY ALL
