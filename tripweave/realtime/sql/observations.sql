SELECT * FROM (
    FROM trip_updates
    WHERE service_date IS NOT NULL AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_date, trip_id, stop_sequence
        ORDER BY reported_at DESC, update_id DESC) = 1)
WHERE arrival_delay IS NOT NULL
    AND (schedule_relationship = 'SCHEDULED' OR schedule_relationship IS NULL)
