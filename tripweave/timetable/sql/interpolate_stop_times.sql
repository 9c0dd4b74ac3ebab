-- uses: calls
WITH filled AS (
    SELECT trip_id, stop_sequence, stop_id, nth,
        coalesce(arrival_s, departure_s) AS arrives, coalesce(departure_s, arrival_s) AS leaves
    FROM calls
), given AS (
    FROM filled WHERE arrives IS NOT NULL
), framed AS (
    SELECT c.*,
        b.leaves + floor((a.arrives - b.leaves) * (c.nth - b.nth) / (a.nth - b.nth))::BIGINT
            AS guess
    FROM filled c
    ASOF LEFT JOIN given b ON c.trip_id = b.trip_id AND c.nth > b.nth
    ASOF LEFT JOIN given a ON c.trip_id = a.trip_id AND c.nth < a.nth
)
SELECT trip_id, stop_sequence, stop_id,
    coalesce(arrives, guess) AS arrival_s,
    coalesce(leaves, guess) AS departure_s,
    CASE WHEN arrives IS NOT NULL THEN 'given' WHEN guess IS NOT NULL THEN 'interpolated'
        ELSE 'unknown' END AS time_source
FROM framed
