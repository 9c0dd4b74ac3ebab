-- uses: hops, stop_positions
WITH links AS (
    SELECT DISTINCT route_id, from_stop_id, to_stop_id,
        round(2 * 6371000 * asin(list_distance(a.unit, b.unit) / 2))::BIGINT AS spacing_m
    FROM hops
    JOIN raw_trips USING (trip_id)
    JOIN stop_positions a ON a.stop_id = from_stop_id
    JOIN stop_positions b ON b.stop_id = to_stop_id
    WHERE route_id IS NOT NULL AND from_stop_id <> to_stop_id
)
SELECT route_id,
    count(*) AS links,
    count(*) FILTER (spacing_m < 200) AS short_links,
    min(spacing_m) AS min_spacing_m,
    median(spacing_m) AS median_spacing_m,
    max(spacing_m) AS max_spacing_m
FROM links
GROUP BY route_id
