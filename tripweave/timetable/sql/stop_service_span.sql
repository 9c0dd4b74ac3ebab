-- uses: visits
SELECT stop_id,
    count(DISTINCT trip_id) AS trips,
    min(arrival_s) AS first_arrival_s,
    max(departure_s) AS last_departure_s,
    last_departure_s - first_arrival_s AS span_s
FROM raw_stops LEFT JOIN visits USING (stop_id)
WHERE stop_id IS NOT NULL
GROUP BY stop_id
