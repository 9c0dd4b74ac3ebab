"""Timetable queries for trips, stops, routes and service days."""
