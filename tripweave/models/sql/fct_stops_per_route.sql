-- uses: fct_trip_stops
SELECT route_short_name, route_long_name,
    count(DISTINCT stop_id) AS total_stops,
    count(DISTINCT trip_id) AS total_trips
FROM fct_trip_stops
GROUP BY ALL
