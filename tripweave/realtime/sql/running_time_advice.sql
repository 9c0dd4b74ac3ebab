-- uses: calls, observations, trip_routes
WITH observed AS (
    SELECT calls.*, service_date, arrival_delay::BIGINT AS delay_s
    FROM calls JOIN observations USING (trip_id, stop_sequence)
), runs AS (
    SELECT route_id, (a.departure_s // 3600)::INTEGER AS start_hour,
        b.delay_s - a.delay_s AS overrun_s
    FROM observed a
    JOIN observed b USING (service_date, trip_id)
    JOIN trip_routes USING (trip_id)
    WHERE a.nth = 1 AND b.nth = b.trip_calls AND b.nth > 1
        AND a.departure_s IS NOT NULL AND route_id IS NOT NULL
)
SELECT route_id, start_hour,
    count(*) AS runs,
    count(*) FILTER (overrun_s > 0) AS slow_runs,
    median(overrun_s) AS median_overrun_s,
    list(overrun_s ORDER BY overrun_s)[(85 * count(*) + 99) // 100] AS advised_change_s
FROM runs
GROUP BY route_id, start_hour
