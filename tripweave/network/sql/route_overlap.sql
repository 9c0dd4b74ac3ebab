-- uses: route_stops
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY route_id) AS stops FROM route_stops)
SELECT a.route_id AS route_a, b.route_id AS route_b, a.stops AS stops_a, b.stops AS stops_b,
    count(*) AS shared_stops,
    count(*) / (a.stops + b.stops - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.stop_id = b.stop_id AND a.route_id < b.route_id
GROUP BY 1, 2, 3, 4
HAVING jaccard >= 0.5
