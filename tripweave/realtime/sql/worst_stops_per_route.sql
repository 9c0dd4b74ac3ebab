-- uses: observations, trip_routes
SELECT route_id,
    row_number() OVER (PARTITION BY route_id ORDER BY median(arrival_delay) DESC, stop_id)::INTEGER
        AS stop_rank,
    stop_id,
    (SELECT min(stop_name) FROM raw_stops s WHERE s.stop_id = o.stop_id) AS stop_name,
    count(*) AS observations,
    median(arrival_delay) AS median_delay_s
FROM observations o JOIN trip_routes USING (trip_id)
WHERE route_id IS NOT NULL AND stop_id IS NOT NULL
GROUP BY route_id, stop_id
HAVING count(*) >= 5
QUALIFY stop_rank <= 3
