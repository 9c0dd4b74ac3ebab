-- uses: visits, trip_services
WITH spans AS (
    SELECT route_id, service_id, trip_id,
        min(least(arrival_s, departure_s)) AS start_s,
        max(greatest(arrival_s, departure_s)) AS end_s
    FROM visits JOIN trip_services USING (trip_id)
    GROUP BY route_id, service_id, trip_id
    HAVING start_s < end_s
), at_starts AS (
    SELECT a.*, count(*) AS under_way
    FROM spans a
    JOIN spans b ON a.route_id = b.route_id AND a.service_id IS NOT DISTINCT FROM b.service_id
        AND b.start_s <= a.start_s AND a.start_s < b.end_s
    GROUP BY ALL
)
SELECT route_id, service_id,
    count(*) AS trips,
    max(under_way) AS peak_trips,
    first(start_s ORDER BY under_way DESC, start_s) AS peak_at_s,
    sum(end_s - start_s) / 3600 AS vehicle_hours
FROM at_starts
GROUP BY ALL
