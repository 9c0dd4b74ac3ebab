-- uses: visits
WITH gaps AS (
    SELECT *, departure_s - lag(departure_s) OVER (
        PARTITION BY stop_id, route_id, direction_id, service_id ORDER BY departure_s) AS gap
    FROM (
        SELECT DISTINCT stop_id, route_id, direction_id, service_id, trip_id, departure_s
        FROM visits JOIN raw_trips USING (trip_id)
        WHERE route_id IS NOT NULL AND departure_s IS NOT NULL)
)
SELECT stop_id, route_id, direction_id, service_id,
    count(*) AS departures,
    avg(gap) AS mean_gap_s,
    median(gap) AS median_gap_s,
    max(gap) AS max_gap_s,
    sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_s
FROM gaps
GROUP BY ALL
HAVING count(*) > 1
