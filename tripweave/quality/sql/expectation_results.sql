-- uses: stg_routes, stg_stops, stg_trips, fct_busiest_routes
WITH suites AS (
    SELECT 'routes' AS suite, count(*) AS model_rows, 100 AS least_rows, 500 AS most_rows, MAP {
        'not_null:route_id': count(*) - count(route_id),
        'not_null:route_short_name': count(*) - count(route_short_name),
        'not_null:route_long_name': count(*) - count(route_long_name),
        'unique:route_id': count(*) FILTER (copies > 1)} AS offending
    FROM (SELECT *, count(*) OVER (PARTITION BY route_id) AS copies FROM stg_routes)
    UNION ALL
    SELECT 'stops', count(*), 5000, 20000, MAP {
        'not_null:stop_id': count(*) - count(stop_id),
        'not_null:stop_name': count(*) - count(stop_name),
        'not_null:stop_lat': count(*) - count(stop_lat),
        'not_null:stop_lon': count(*) - count(stop_lon),
        'unique:stop_id': count(*) FILTER (copies > 1),
        'between:stop_lat': count(*) FILTER (stop_lat NOT BETWEEN 43 AND 44.5),
        'between:stop_lon': count(*) FILTER (stop_lon NOT BETWEEN -80 AND -78)}
    FROM (SELECT *, count(*) OVER (PARTITION BY stop_id) AS copies FROM stg_stops)
    UNION ALL
    SELECT 'trips', count(*), 50000, 500000, MAP {
        'not_null:trip_id': count(*) - count(trip_id),
        'not_null:route_id': count(*) - count(route_id),
        'unique:trip_id': count(*) FILTER (copies > 1),
        'in_set:direction_id': count(*) FILTER (direction_id NOT IN ('0', '1'))}
    FROM (SELECT *, count(*) OVER (PARTITION BY trip_id) AS copies FROM stg_trips)
    UNION ALL
    SELECT 'busiest_routes', count(*), NULL, NULL, MAP {
        'not_null:route_short_name': count(*) - count(route_short_name),
        'not_null:total_trips': count(*) - count(total_trips),
        'not_null:unique_stops': count(*) - count(unique_stops),
        'between:total_trips': count(*) FILTER (total_trips NOT BETWEEN 1 AND 10000),
        'between:avg_stops_per_trip': count(*) FILTER (avg_stops_per_trip NOT BETWEEN 1 AND 200)}
    FROM fct_busiest_routes
)
SELECT suite,
    split_part(entry.key, ':', 1) AS expectation,
    split_part(entry.key, ':', 2) AS column_name,
    model_rows,
    entry.value AS unexpected_rows,
    entry.value = 0 AS success
FROM (SELECT *, unnest(map_entries(offending)) AS entry FROM suites)
UNION ALL
SELECT suite, 'row_count', '*', model_rows, NULL, model_rows BETWEEN least_rows AND most_rows
FROM suites
WHERE least_rows IS NOT NULL
