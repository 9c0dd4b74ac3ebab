-- uses: stop_positions, nearby_stop_pairs
WITH RECURSIVE steps AS (
    SELECT unnest([stop_a, stop_b]) AS here, unnest([stop_b, stop_a]) AS there
    FROM nearby_stop_pairs WHERE distance_m <= 50
), joined (stop_id, other) AS (
    SELECT stop_id, stop_id FROM stop_positions
    UNION SELECT stop_id, there FROM joined JOIN steps ON other = here
)
SELECT joined.stop_id, min(other) AS station_id, count(DISTINCT other) AS station_stops,
    count(DISTINCT trip_id) AS station_trips
FROM joined LEFT JOIN raw_stop_times v ON v.stop_id = other
GROUP BY ALL
