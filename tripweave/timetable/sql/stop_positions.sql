-- Each stop's position, also as a unit vector: two of those are 2 * sin(angle / 2) apart.
SELECT stop_id, stop_lat, stop_lon,
    [cos(radians(stop_lat)) * cos(radians(stop_lon)),
        cos(radians(stop_lat)) * sin(radians(stop_lon)),
        sin(radians(stop_lat))] AS unit
FROM raw_stops
WHERE stop_id IS NOT NULL AND stop_lat BETWEEN 43 AND 44.5 AND stop_lon BETWEEN -80 AND -78
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY stop_lat, stop_lon) = 1
