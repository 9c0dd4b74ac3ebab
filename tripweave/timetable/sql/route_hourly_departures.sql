-- uses: visits, trip_services
WITH starts AS (
    SELECT route_id, service_id, min(departure_s) // 3600 AS start_hour
    FROM visits JOIN trip_services USING (trip_id)
    WHERE departure_s IS NOT NULL
    GROUP BY route_id, service_id, trip_id
), hours AS (
    SELECT route_id, service_id, unnest(generate_series(min(start_hour), max(start_hour))) AS h
    FROM starts GROUP BY route_id, service_id
)
SELECT hours.route_id, hours.service_id, h::INTEGER AS service_hour, count(start_hour) AS trips
FROM hours
LEFT JOIN starts s ON s.route_id = hours.route_id AND s.start_hour = h
    AND s.service_id IS NOT DISTINCT FROM hours.service_id
GROUP BY ALL
