"""Transit timetable (GTFS) loading, modelling and analysis on Apache Spark."""

__version__ = "0.1.0"
