-- uses: calls, observations
WITH matched AS (
    FROM observations SEMI JOIN calls USING (trip_id, stop_sequence)
), planned AS (
    FROM calls JOIN (SELECT DISTINCT service_date, trip_id FROM matched) USING (trip_id)
)
SELECT p.service_date, p.trip_id, p.stop_sequence, p.stop_id,
    p.service_date + to_seconds(arrival_s) AS scheduled_at,
    arrival_delay AS delay_s,
    CASE WHEN m.stop_sequence = p.stop_sequence THEN 'observed'
        WHEN m.stop_sequence < p.stop_sequence THEN 'carried' ELSE 'none' END AS delay_source,
    scheduled_at + to_seconds(arrival_delay) AS realized_at
FROM planned p
ASOF LEFT JOIN matched m ON p.service_date = m.service_date AND p.trip_id = m.trip_id
    AND p.stop_sequence >= m.stop_sequence
