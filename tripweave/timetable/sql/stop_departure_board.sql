-- uses: visits, trip_routes, service_dates
SELECT DISTINCT stop_id, trip_id, service_date,
    service_date + to_seconds(departure_s) AS departs_at, trip_routes.route_id
FROM visits
JOIN raw_trips USING (trip_id)
JOIN service_dates USING (service_id)
JOIN trip_routes USING (trip_id)
WHERE departs_at::DATE = DATE '2026-02-10'
