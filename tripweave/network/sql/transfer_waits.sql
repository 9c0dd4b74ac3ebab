-- uses: calls, trip_services
WITH listed AS (
    SELECT * FROM calls
    JOIN (
        FROM trip_services WHERE service_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY route_id, service_id) = 1
    ) USING (trip_id)
), waits AS (
    SELECT a.stop_id, a.service_id, a.route_id, min(d.departure_s - a.arrival_s) AS wait_s
    FROM (FROM listed WHERE nth > 1 AND arrival_s IS NOT NULL) a
    LEFT JOIN (FROM listed WHERE nth < trip_calls) d
        ON a.stop_id = d.stop_id AND a.service_id = d.service_id AND a.route_id <> d.route_id
        AND d.departure_s BETWEEN a.arrival_s + 120 AND a.arrival_s + 3600
    GROUP BY a.stop_id, a.service_id, a.route_id, a.trip_id, a.nth
)
SELECT stop_id, service_id, route_id,
    count(*) AS arrivals, count(wait_s) AS connected, avg(wait_s) AS mean_wait_s
FROM waits
GROUP BY ALL
