SELECT trip_id, min(route_id) AS route_id FROM raw_trips WHERE trip_id IS NOT NULL GROUP BY trip_id
