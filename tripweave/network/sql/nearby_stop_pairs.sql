-- uses: stop_positions
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b,
    2 * 6371000 * asin(list_distance(a.unit, b.unit) / 2) AS distance_m
FROM stop_positions a
JOIN stop_positions b ON b.stop_lat BETWEEN a.stop_lat - 0.002 AND a.stop_lat + 0.002
WHERE stop_a < stop_b AND distance_m <= 200
