-- uses: stg_routes
-- Labels of the GTFS route_type codes.
WITH labels (route_type, label) AS (
    VALUES ('0', 'Tram / Streetcar'), ('1', 'Subway / Metro'), ('2', 'Rail'), ('3', 'Bus'),
        ('4', 'Ferry'), ('5', 'Cable Car'), ('7', 'Funicular')
)
SELECT coalesce(label, 'Unknown') AS transit_type,
    count(DISTINCT route_id) AS total_routes,
    count(DISTINCT route_short_name) AS unique_route_names
FROM stg_routes LEFT JOIN labels USING (route_type)
GROUP BY route_type, label
