-- uses: visits, trip_services, service_dates
SELECT service_date, route_id, count(*) AS trips, coalesce(sum(events), 0)::BIGINT AS stop_events
FROM (
    SELECT DISTINCT service_date, route_id, trip_id
    FROM trip_services JOIN service_dates USING (service_id))
LEFT JOIN (
    SELECT trip_id, count(DISTINCT stop_sequence) AS events FROM visits GROUP BY 1) USING (trip_id)
GROUP BY ALL
