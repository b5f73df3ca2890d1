-- Resampled rows of user-weeks with at least 2 rows.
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
), res AS (
    SELECT label,
           make_timestamp(greatest(epoch_us(ts) - epoch_us(ts) % 600000000,
                                   epoch_us(ts) - epoch_us(ts) % 3600000000)) AS ts,
           avg(lat) AS lat, avg(lon) AS lon, count(*) AS n
    FROM points
    GROUP BY 1, 2
)
SELECT label, year, week, ts, lat, lon FROM (
    SELECT label, CAST(year(ts) AS INTEGER) AS year, CAST(weekofyear(ts) AS INTEGER) AS week, ts, lat, lon,
           count(*) OVER (PARTITION BY label, year(ts), weekofyear(ts)) AS cnt
    FROM res
) WHERE cnt >= 2
