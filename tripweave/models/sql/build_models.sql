-- uses: fct_trip_stops, fct_stops_per_route, fct_busiest_routes, fct_stop_popularity
-- uses: fct_route_type_summary, fct_direction_analysis
SELECT 'stg_routes' AS model, 'view' AS materialized, count(*) AS row_count FROM stg_routes
UNION ALL SELECT 'stg_stops', 'view', count(*) FROM stg_stops
UNION ALL SELECT 'stg_trips', 'view', count(*) FROM stg_trips
UNION ALL SELECT 'stg_stop_times', 'view', count(*) FROM stg_stop_times
UNION ALL SELECT 'fct_trip_stops', 'table', count(*) FROM fct_trip_stops
UNION ALL SELECT 'fct_stops_per_route', 'table', count(*) FROM fct_stops_per_route
UNION ALL SELECT 'fct_busiest_routes', 'table', count(*) FROM fct_busiest_routes
UNION ALL SELECT 'fct_stop_popularity', 'table', count(*) FROM fct_stop_popularity
UNION ALL SELECT 'fct_route_type_summary', 'table', count(*) FROM fct_route_type_summary
UNION ALL SELECT 'fct_direction_analysis', 'table', count(*) FROM fct_direction_analysis
