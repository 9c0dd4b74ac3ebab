-- uses: calls
SELECT trip_id, stop_sequence, stop_id, fault
FROM (
    SELECT *, 'bad_time' AS fault FROM calls WHERE has_bad_time
    UNION ALL SELECT *, 'untimed_end' FROM calls
    WHERE nth IN (1, trip_calls) AND (arrival_s IS NULL OR departure_s IS NULL)
    UNION ALL SELECT *, 'departs_before_arrival' FROM calls WHERE departure_s < arrival_s
    UNION ALL SELECT *, 'single_call' FROM calls WHERE trip_calls = 1
    UNION ALL SELECT c.*, 'runs_backwards'
    FROM calls c
    ASOF JOIN (FROM calls WHERE departure_s IS NOT NULL) e
        ON c.trip_id = e.trip_id AND c.nth > e.nth
    WHERE c.arrival_s < e.departure_s)
