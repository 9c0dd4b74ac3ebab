-- uses: fct_trip_stops, fct_stops_per_route, fct_busiest_routes
-- uses: fct_stop_popularity, fct_route_type_summary, fct_direction_analysis
SELECT 'fct_trip_stops' AS mart, column_name, counts[1] AS row_count, counts[2] AS filled,
    counts[3] AS distinct_values
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM fct_trip_stops)
    ON COLUMNS(*) INTO NAME column_name VALUE counts)
UNION ALL
SELECT 'fct_stops_per_route' AS mart, column_name, counts[1] AS row_count, counts[2] AS filled,
    counts[3] AS distinct_values
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM fct_stops_per_route)
    ON COLUMNS(*) INTO NAME column_name VALUE counts)
UNION ALL
SELECT 'fct_busiest_routes' AS mart, column_name, counts[1] AS row_count, counts[2] AS filled,
    counts[3] AS distinct_values
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM fct_busiest_routes)
    ON COLUMNS(*) INTO NAME column_name VALUE counts)
UNION ALL
SELECT 'fct_stop_popularity' AS mart, column_name, counts[1] AS row_count, counts[2] AS filled,
    counts[3] AS distinct_values
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM fct_stop_popularity)
    ON COLUMNS(*) INTO NAME column_name VALUE counts)
UNION ALL
SELECT 'fct_route_type_summary' AS mart, column_name, counts[1] AS row_count, counts[2] AS filled,
    counts[3] AS distinct_values
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM fct_route_type_summary)
    ON COLUMNS(*) INTO NAME column_name VALUE counts)
UNION ALL
SELECT 'fct_direction_analysis' AS mart, column_name, counts[1] AS row_count, counts[2] AS filled,
    counts[3] AS distinct_values
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM fct_direction_analysis)
    ON COLUMNS(*) INTO NAME column_name VALUE counts)
