SELECT * FROM (
    SELECT service_id, day::DATE AS service_date
    FROM (
        SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
        FROM service_calendar)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = '1'
    UNION SELECT service_id, service_date FROM service_exceptions WHERE exception_type = '1'
    EXCEPT SELECT service_id, service_date FROM service_exceptions WHERE exception_type = '2')
WHERE service_id IS NOT NULL AND service_date IS NOT NULL
