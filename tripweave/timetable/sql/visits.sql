-- uses: timed_stop_times
SELECT * FROM timed_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
