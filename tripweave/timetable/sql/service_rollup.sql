-- uses: route_events
SELECT CASE grouping(route_type, route_id, direction_id)
        WHEN 7 THEN 'network' WHEN 3 THEN 'mode' WHEN 1 THEN 'route' ELSE 'direction' END AS grain,
    route_type, route_id, direction_id,
    count(DISTINCT route_id) AS routes,
    count(DISTINCT trip_id) AS trips,
    count(DISTINCT stop_id) AS stops
FROM route_events
GROUP BY ROLLUP (route_type, route_id, direction_id)
