-- uses: stg_routes, stg_trips, stg_stop_times
WITH labels (direction_id, label) AS (VALUES ('0', 'Outbound'), ('1', 'Inbound'))
SELECT route_short_name, route_long_name, direction_id,
    coalesce(label, 'Unknown') AS direction_label,
    trip_headsign,
    count(DISTINCT trip_id) AS total_trips,
    count(DISTINCT stop_id) AS unique_stops
FROM stg_trips
LEFT JOIN labels USING (direction_id)
LEFT JOIN stg_routes USING (route_id)
LEFT JOIN stg_stop_times USING (trip_id)
WHERE direction_id IS NOT NULL
GROUP BY ALL
