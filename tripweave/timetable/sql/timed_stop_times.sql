-- Raw stop times with their valid times in seconds.
SELECT * EXCLUDE (times),
    times[1] AS arrival_s,
    times[2] AS departure_s,
    list_count(times) < list_count([arrival_time, departure_time]) AS has_bad_time
FROM (
    SELECT *, [
        if(regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]'),
            t[:-7]::BIGINT * 3600 + t[-5:-4]::BIGINT * 60 + t[-2:]::BIGINT, NULL)
        FOR t IN [arrival_time, departure_time]] AS times
    FROM raw_stop_times)
