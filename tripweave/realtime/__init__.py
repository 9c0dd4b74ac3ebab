"""Compare realtime delay updates with the timetable."""
