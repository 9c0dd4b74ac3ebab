"""Models trained on the timetable and historical delay reports."""
