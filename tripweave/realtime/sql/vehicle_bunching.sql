-- uses: visits, observations
WITH lines AS (
    SELECT trip_id, route_id, direction_id FROM raw_trips
    WHERE route_id IS NOT NULL AND direction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY route_id, direction_id) = 1
), arrivals AS (
    SELECT service_date, route_id, direction_id, stop_id, trip_id, stop_sequence,
        min(arrival_s) AS planned_s, min(arrival_s + arrival_delay) AS actual_s
    FROM observations JOIN visits USING (trip_id, stop_sequence, stop_id) JOIN lines USING (trip_id)
    WHERE arrival_s IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    SELECT *, lag(trip_id) OVER queue AS trip_ahead,
        planned_s - lag(planned_s) OVER queue AS planned_gap,
        actual_s - lag(actual_s) OVER queue AS actual_gap
    FROM arrivals
    WINDOW queue AS (
        PARTITION BY service_date, route_id, direction_id, stop_id
        ORDER BY actual_s, planned_s, trip_id, stop_sequence)
)
SELECT route_id, direction_id, service_date,
    count(*) AS pairs,
    count(*) FILTER (actual_gap < abs(planned_gap) / 2) AS bunched,
    count(*) FILTER (planned_gap < 0) AS overtaken
FROM neighbours
WHERE trip_ahead <> trip_id
GROUP BY ALL
