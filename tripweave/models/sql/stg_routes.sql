SELECT * EXCLUDE (agency_id) FROM raw_routes WHERE route_id IS NOT NULL
