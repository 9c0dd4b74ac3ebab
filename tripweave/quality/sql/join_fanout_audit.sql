-- uses: fct_trip_stops
SELECT trip_id,
    count(*) AS staged_rows,
    fact_rows,
    bool_or(stop_id IN (SELECT stop_id FROM stg_stops GROUP BY 1 HAVING count(*) > 1))
        AS repeated_stop,
    trip_id IN (SELECT trip_id FROM stg_trips GROUP BY 1 HAVING count(*) > 1) AS repeated_trip,
    trip_id IN (
        SELECT trip_id FROM stg_trips
        WHERE route_id IN (SELECT route_id FROM stg_routes GROUP BY 1 HAVING count(*) > 1)
    ) AS repeated_route
FROM stg_stop_times
JOIN (SELECT trip_id, count(*) AS fact_rows FROM fct_trip_stops GROUP BY 1) USING (trip_id)
GROUP BY trip_id, fact_rows
HAVING fact_rows > count(*)
