WITH variants AS (
    SELECT 'raw_routes' AS table_name, route_id AS record_id, NULL::INTEGER AS stop_sequence,
        count(*) AS copies
    FROM raw_routes GROUP BY route_id, agency_id, route_short_name, route_long_name, route_type
    UNION ALL SELECT 'raw_stops', stop_id, NULL, count(*)
    FROM raw_stops GROUP BY stop_id, stop_name, stop_lat, stop_lon
    UNION ALL SELECT 'raw_trips', trip_id, NULL, count(*)
    FROM raw_trips GROUP BY trip_id, route_id, service_id, trip_headsign, direction_id
    UNION ALL SELECT 'raw_stop_times', trip_id, stop_sequence, count(*)
    FROM raw_stop_times WHERE stop_sequence IS NOT NULL
    GROUP BY trip_id, stop_sequence, stop_id, arrival_time, departure_time
)
SELECT table_name, record_id, stop_sequence, sum(copies)::BIGINT AS row_count, count(*) AS variants
FROM variants
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING sum(copies) > 1
