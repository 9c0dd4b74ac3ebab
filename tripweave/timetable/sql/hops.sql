-- uses: calls
SELECT a.trip_id, a.stop_sequence, b.stop_sequence AS next_sequence,
    a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
    if(b.arrival_s >= a.departure_s, b.arrival_s - a.departure_s, NULL) AS run_s
FROM calls a JOIN calls b ON a.trip_id = b.trip_id AND a.nth + 1 = b.nth
