-- uses: calls, trip_services
SELECT route_id, service_id, trip_id,
    min(trip_id) OVER alike AS kept_trip_id,
    count(*) OVER alike AS group_size
FROM trip_services
JOIN (
    SELECT trip_id, list((stop_id, arrival_s, departure_s) ORDER BY nth) AS timetable
    FROM calls GROUP BY trip_id) USING (trip_id)
WHERE service_id IS NOT NULL
WINDOW alike AS (PARTITION BY route_id, service_id, timetable)
QUALIFY group_size > 1
