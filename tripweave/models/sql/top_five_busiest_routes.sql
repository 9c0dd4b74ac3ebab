-- uses: fct_busiest_routes
SELECT row_number() OVER (
        ORDER BY total_trips DESC, route_short_name, route_long_name, route_type
    )::INTEGER AS route_rank,
    * EXCLUDE (total_stop_events, avg_stops_per_trip)
FROM fct_busiest_routes
QUALIFY route_rank <= 5
