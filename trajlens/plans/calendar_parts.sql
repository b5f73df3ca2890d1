-- Calendar fields of every trace point; weekday counts Monday as 0, week is ISO.
WITH box AS (
    SELECT south, north, west, east FROM city_boxes WHERE name = 'riverside'
), points AS (
    SELECT g.label,
           try_strptime(g.datetime, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) AS ts,
           g.lat, g.lon
    FROM gps_trace g, box b
    WHERE g.label IS NOT NULL
      AND g.lat BETWEEN b.south AND b.north
      AND g.lon BETWEEN b.west AND b.east
      AND try_strptime(g.datetime, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
)
SELECT label, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       CAST(weekofyear(ts) AS INTEGER) AS week
FROM points
