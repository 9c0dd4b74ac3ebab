-- uses: distinct_updates
WITH marked AS (
    SELECT *, reported_at > lag(reported_at) OVER (PARTITION BY vehicle_id ORDER BY reported_at)
        + INTERVAL 1800 SECOND AS after_gap
    FROM distinct_updates WHERE vehicle_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY vehicle_id ORDER BY reported_at) AS gaps
    FROM marked
)
SELECT vehicle_id, min(reported_at) AS session_start, max(reported_at) AS session_end,
    count(*) AS updates, count(DISTINCT trip_id) AS trips
FROM numbered
GROUP BY vehicle_id, gaps
