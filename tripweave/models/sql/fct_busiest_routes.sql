-- uses: route_events
SELECT route_short_name, route_long_name, route_type,
    count(DISTINCT trip_id) AS total_trips,
    count(DISTINCT stop_id) AS unique_stops,
    count(stop_id) AS total_stop_events,
    (1000 * total_stop_events // nullif(total_trips, 0) + 5) // 10 / 100 AS avg_stops_per_trip
FROM route_events
GROUP BY 1, 2, 3
