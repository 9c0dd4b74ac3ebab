-- uses: calls, stop_positions
WITH legs AS (
    SELECT trip_id, unit, lag(unit) OVER (PARTITION BY trip_id ORDER BY nth) AS came_from
    FROM calls JOIN stop_positions USING (stop_id)
), lengths AS (
    SELECT trip_id, sum(2 * 6371000 * asin(list_distance(unit, came_from) / 2)) AS metres
    FROM legs WHERE came_from IS NOT NULL GROUP BY trip_id
)
SELECT trip_id, a.trip_calls AS calls, a.stop_id AS first_stop_id, z.stop_id AS last_stop_id,
    a.departure_s AS start_s, z.arrival_s AS end_s, end_s - start_s AS duration_s,
    coalesce(metres, 0) AS length_m
FROM (FROM calls WHERE nth = 1) a
JOIN (FROM calls WHERE nth = trip_calls) z USING (trip_id)
LEFT JOIN lengths USING (trip_id)
