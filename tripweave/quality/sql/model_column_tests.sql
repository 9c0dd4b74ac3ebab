-- uses: fct_trip_stops, fct_stops_per_route
WITH nulls AS (
    SELECT 'stg_routes' AS model,
        count(*) - count(COLUMNS(['route_id', 'route_short_name', 'route_long_name']))
    FROM stg_routes
    UNION ALL BY NAME
    SELECT 'stg_stops' AS model,
        count(*) - count(COLUMNS(['stop_id', 'stop_name', 'stop_lat', 'stop_lon']))
    FROM stg_stops
    UNION ALL BY NAME
    SELECT 'stg_trips' AS model, count(*) - count(COLUMNS(['trip_id', 'route_id'])) FROM stg_trips
    UNION ALL BY NAME
    SELECT 'stg_stop_times' AS model,
        count(*) - count(COLUMNS(['trip_id', 'stop_id', 'stop_sequence']))
    FROM stg_stop_times
    UNION ALL BY NAME
    SELECT 'fct_trip_stops' AS model, count(*) - count(COLUMNS(['trip_id', 'stop_id', 'route_id']))
    FROM fct_trip_stops
    UNION ALL BY NAME
    SELECT 'fct_stops_per_route' AS model,
        count(*) - count(COLUMNS(['route_short_name', 'total_trips', 'total_stops']))
    FROM fct_stops_per_route
), results AS (
    SELECT model, 'not_null' AS test, column_name, failures
    FROM nulls UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    UNION ALL SELECT 'stg_routes', 'unique', 'route_id', count(*)
    FROM (SELECT route_id FROM stg_routes GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_stops', 'unique', 'stop_id', count(*)
    FROM (SELECT stop_id FROM stg_stops GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_trips', 'unique', 'trip_id', count(*)
    FROM (SELECT trip_id FROM stg_trips GROUP BY 1 HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
