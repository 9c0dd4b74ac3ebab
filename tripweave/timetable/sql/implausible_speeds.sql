-- uses: hops, stop_positions
SELECT trip_id, stop_sequence, from_stop_id, to_stop_id, run_s,
    2 * 6371000 * asin(list_distance(a.unit, b.unit) / 2) AS distance_m,
    3.6 * distance_m / greatest(run_s, 60) AS speed_kmh
FROM hops
JOIN stop_positions a ON a.stop_id = from_stop_id
JOIN stop_positions b ON b.stop_id = to_stop_id
WHERE run_s IS NOT NULL AND speed_kmh > 150
