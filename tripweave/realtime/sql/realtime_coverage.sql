-- uses: service_dates, trip_routes
WITH planned AS (
    SELECT DISTINCT service_date, trip_id FROM raw_trips JOIN service_dates USING (service_id)
    WHERE service_date IN (SELECT service_date FROM trip_updates)
), heard AS (
    SELECT service_date, trip_id, coalesce(schedule_relationship, '') = 'CANCELED' AS called_off
    FROM trip_updates
    QUALIFY row_number() OVER (
        PARTITION BY service_date, trip_id ORDER BY reported_at DESC, update_id DESC) = 1
)
SELECT service_date, route_id,
    count(*) AS scheduled,
    count(*) FILTER (NOT called_off) AS tracked,
    count(*) FILTER (called_off) AS cancelled,
    count(*) FILTER (called_off IS NULL) AS silent
FROM planned JOIN trip_routes USING (trip_id) LEFT JOIN heard USING (service_date, trip_id)
GROUP BY ALL
