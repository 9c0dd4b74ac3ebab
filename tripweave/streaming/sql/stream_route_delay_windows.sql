-- uses: distinct_updates, trip_routes
SELECT route_id,
    time_bucket(INTERVAL 15 MINUTE, reported_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS updates,
    count(*) FILTER (arrival_delay > 300) AS late_updates,
    avg(arrival_delay) AS mean_delay_s,
    max(arrival_delay) AS max_delay_s
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM distinct_updates WHERE gives_delay)
LEFT JOIN trip_routes USING (trip_id)
GROUP BY ALL
