SELECT DISTINCT trip_id, route_id, service_id
FROM raw_trips
WHERE trip_id IS NOT NULL AND route_id IS NOT NULL
