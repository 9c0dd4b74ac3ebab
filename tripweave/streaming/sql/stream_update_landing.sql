-- uses: distinct_updates
SELECT service_date,
    count(*) FILTER (usable) AS stored_updates,
    count(*) FILTER (NOT usable) AS quarantined_updates,
    count(*) FILTER (usable AND received_at > reported_at + INTERVAL 300 SECOND) AS late_updates
FROM (
    SELECT *, trip_id IS NOT NULL AND service_date IS NOT NULL
        AND (stop_sequence IS NOT NULL
            OR coalesce(schedule_relationship, '') = 'CANCELED') AS usable
    FROM distinct_updates)
GROUP BY service_date
