-- uses: timed_stop_times
WITH checked AS (
    SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time, CASE
        WHEN trip_id IS NULL OR stop_id IS NULL OR stop_sequence IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM raw_trips t WHERE t.trip_id = v.trip_id) THEN 'unknown_trip'
        WHEN NOT EXISTS (FROM raw_stops s WHERE s.stop_id = v.stop_id) THEN 'unknown_stop'
        WHEN has_bad_time THEN 'bad_time' END AS reason
    FROM timed_stop_times v
)
SELECT * FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT * REPLACE ('repeated_key' AS reason) FROM checked WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_sequence ORDER BY stop_id, arrival_time, departure_time) > 1
