-- uses: distinct_updates, trip_routes
SELECT service_date, trip_id, route_id,
    last(COLUMNS(['stop_id', 'vehicle_id', 'schedule_relationship', 'reported_at'])
        ORDER BY u.reported_at, update_id),
    last(arrival_delay ORDER BY u.reported_at, update_id) FILTER (arrival_delay IS NOT NULL)
        AS last_delay_s,
    max(arrival_delay) AS max_delay_s,
    count(*) AS updates
FROM distinct_updates u LEFT JOIN trip_routes USING (trip_id)
WHERE service_date IS NOT NULL AND trip_id IS NOT NULL
GROUP BY service_date, trip_id, route_id
