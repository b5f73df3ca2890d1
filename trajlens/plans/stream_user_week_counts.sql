-- Distinct points, active buckets and first and last time per user-week.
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
), d AS (SELECT DISTINCT label, ts, lat, lon FROM points)
SELECT label, CAST(year(ts) AS INTEGER) AS year, CAST(weekofyear(ts) AS INTEGER) AS week,
       count(*) AS n_points,
       count(DISTINCT greatest(epoch_us(ts) - epoch_us(ts) % 600000000, epoch_us(ts) - epoch_us(ts) % 3600000000)) AS n_buckets,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM d GROUP BY 1, 2, 3
