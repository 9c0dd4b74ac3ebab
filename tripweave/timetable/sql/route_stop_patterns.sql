-- uses: calls
SELECT route_id, direction_id,
    row_number() OVER (PARTITION BY route_id, direction_id ORDER BY count(*) DESC, min(trip_id))
        ::INTEGER AS pattern_rank,
    stop_ids, count(*) AS trips, min(trip_id) AS example_trip_id
FROM (SELECT DISTINCT trip_id, route_id, direction_id FROM raw_trips WHERE route_id IS NOT NULL)
JOIN (SELECT trip_id, list(stop_id ORDER BY nth) AS stop_ids FROM calls GROUP BY 1) USING (trip_id)
GROUP BY route_id, direction_id, stop_ids
