SELECT DISTINCT ON (update_id) *,
    arrival_delay IS NOT NULL
        AND (schedule_relationship = 'SCHEDULED' OR schedule_relationship IS NULL) AS gives_delay
FROM trip_updates
