-- uses: hops, observations
SELECT from_stop_id, to_stop_id,
    count(*) AS passages,
    sum(b.arrival_delay::BIGINT - a.arrival_delay)::BIGINT AS total_gain_s,
    median(b.arrival_delay::BIGINT - a.arrival_delay) AS median_gain_s
FROM hops h
JOIN observations a ON a.trip_id = h.trip_id AND a.stop_sequence = h.stop_sequence
JOIN observations b ON b.trip_id = h.trip_id AND b.stop_sequence = h.next_sequence
    AND b.service_date = a.service_date
GROUP BY ALL
