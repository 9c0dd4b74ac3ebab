"""Geospatial and graph analysis of the timetable."""
