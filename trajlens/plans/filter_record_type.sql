-- The phone log's GPS records.
SELECT rid, label, tz, time, type FROM sensor_records WHERE type = 'gps'
