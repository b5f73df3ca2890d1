-- Raw rows per dataset by what ingestion does with them: kept, or the first reason against them.
WITH trace AS (
    SELECT 'trace' AS source,
           CASE WHEN try_strptime(g.datetime, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) IS NULL THEN 'time'
                WHEN g.lat IS NULL OR g.lon IS NULL THEN 'position'
                WHEN g.lat BETWEEN b.south AND b.north AND g.lon BETWEEN b.west AND b.east THEN 'kept'
                ELSE 'outside' END AS outcome
    FROM gps_trace g, city_boxes b WHERE b.name = 'riverside'
), readings AS (
    SELECT f.rid, f.unix, f.lat, f.lon,
           CASE WHEN f.rid NOT IN (SELECT rid FROM sensor_records WHERE type = 'gps') THEN 'record'
                WHEN f.lat BETWEEN b.south AND b.north AND f.lon BETWEEN b.west AND b.east THEN 'kept'
                ELSE 'outside' END AS outcome
    FROM sensor_fixes f, city_boxes b WHERE b.name = 'lakeside'
), sensor AS (
    SELECT 'sensor' AS source,
           CASE WHEN outcome = 'kept' AND row_number() OVER (PARTITION BY rid, outcome ORDER BY unix, lat, lon) > 1
                THEN 'repeated' ELSE outcome END AS outcome
    FROM readings
), checkin AS (
    SELECT 'checkin' AS source,
           CASE WHEN try_strptime(substr(utc_time, 5), '%b %d %H:%M:%S %z %Y') IS NULL THEN 'time' ELSE 'kept' END AS outcome
    FROM checkins
), parts AS (
    SELECT line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS p FROM track_lines
), fixes AS (
    SELECT line_no, TRY_CAST(p[1] AS DOUBLE) AS lat, TRY_CAST(p[2] AS DOUBLE) AS lon,
           coalesce(len(p) = 7 AND TRY_CAST(p[1] AS DOUBLE) IS NOT NULL AND TRY_CAST(p[2] AS DOUBLE) IS NOT NULL
                    AND regexp_full_match(p[6], '\d{4}-\d{2}-\d{2}') AND regexp_full_match(p[7], '\d{2}:\d{2}:\d{2}')
                    AND try_strptime(p[6] || ' ' || p[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS is_fix
    FROM parts
), track AS (
    SELECT 'track' AS source,
           CASE WHEN NOT is_fix THEN 'format'
                WHEN f.lat BETWEEN b.south AND b.north AND f.lon BETWEEN b.west AND b.east THEN 'kept'
                ELSE 'outside' END AS outcome
    FROM fixes f, city_boxes b WHERE b.name = 'red_plain' AND (is_fix OR line_no > 6)
)
SELECT source, outcome, count(*) AS n
FROM (SELECT * FROM trace UNION ALL SELECT * FROM sensor UNION ALL SELECT * FROM checkin UNION ALL SELECT * FROM track)
GROUP BY source, outcome
