SELECT table_name, column_name, column_type = 'VARCHAR' AS is_text
FROM (
    SELECT 'routes' AS table_name, * FROM (DESCRIBE raw_routes)
    UNION ALL SELECT 'stops', * FROM (DESCRIBE raw_stops)
    UNION ALL SELECT 'trips', * FROM (DESCRIBE raw_trips)
    UNION ALL SELECT 'stop_times', * FROM (DESCRIBE raw_stop_times))
WHERE column_name <> 'loaded_at'
