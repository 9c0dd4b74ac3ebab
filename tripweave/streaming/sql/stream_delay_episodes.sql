-- uses: distinct_updates
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY service_date, trip_id) AS reports,
        row_number() OVER (
            PARTITION BY service_date, trip_id ORDER BY reported_at, update_id) AS nth
    FROM distinct_updates
    WHERE gives_delay AND service_date IS NOT NULL AND trip_id IS NOT NULL
), late AS (
    SELECT *, nth - row_number() OVER (PARTITION BY service_date, trip_id ORDER BY nth) AS series
    FROM numbered WHERE arrival_delay > 300
)
SELECT service_date, trip_id,
    row_number() OVER (PARTITION BY service_date, trip_id ORDER BY series)::INTEGER AS episode,
    min(reported_at) AS started_at, max(reported_at) AS ended_at, count(*) AS updates,
    max(arrival_delay) AS peak_delay_s, max(nth) < max(reports) AS recovered
FROM late
GROUP BY service_date, trip_id, series
HAVING count(*) >= 3
