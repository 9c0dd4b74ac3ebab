-- Every loaded value as text, with the number of its row.
SELECT 'routes' AS table_name, *
FROM (SELECT row_number() OVER () AS row_id, * EXCLUDE (loaded_at) FROM raw_routes)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL SELECT 'stops', *
FROM (
    SELECT row_number() OVER () AS row_id, stop_id, stop_name,
        (stop_lat + 0)::VARCHAR AS stop_lat, (stop_lon + 0)::VARCHAR AS stop_lon
    FROM raw_stops)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL SELECT 'trips', *
FROM (SELECT row_number() OVER () AS row_id, * EXCLUDE (loaded_at) FROM raw_trips)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL SELECT 'stop_times', *
FROM (
    SELECT row_number() OVER () AS row_id, COLUMNS(* EXCLUDE (loaded_at))::VARCHAR
    FROM raw_stop_times)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
