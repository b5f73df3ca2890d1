-- Record epoch seconds as a UTC time with Date and Time texts.
SELECT rid, make_timestamp(time * 1000000) AS ts, strftime(make_timestamp(time * 1000000), '%Y-%m-%d') AS Date,
       strftime(make_timestamp(time * 1000000), '%H:%M:%S') AS Time
FROM sensor_records
