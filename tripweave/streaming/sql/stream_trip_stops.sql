-- uses: fct_trip_stops
SELECT * FROM fct_trip_stops
