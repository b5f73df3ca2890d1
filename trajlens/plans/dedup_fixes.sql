-- One reading per record id, the one with the smallest (unix, lat, lon).
SELECT rid, unix, lat, lon, alt FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY unix, lat, lon) AS rn FROM sensor_fixes
) WHERE rn = 1
