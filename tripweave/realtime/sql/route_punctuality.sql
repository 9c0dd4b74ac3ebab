-- uses: observations, trip_routes
SELECT route_id, service_date,
    count(*) AS observations,
    count(*) FILTER (arrival_delay < -60) AS early,
    count(*) FILTER (arrival_delay BETWEEN -60 AND 300) AS on_time,
    count(*) FILTER (arrival_delay > 300) AS late,
    on_time / count(*) AS on_time_share,
    avg(arrival_delay) AS mean_delay_s,
    list_sort(list(arrival_delay))[(count(*) + 1) // 2] AS p50_delay_s,
    list_sort(list(arrival_delay))[(9 * count(*) + 9) // 10] AS p90_delay_s
FROM observations LEFT JOIN trip_routes USING (trip_id)
GROUP BY route_id, service_date
