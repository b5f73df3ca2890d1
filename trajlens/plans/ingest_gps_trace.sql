-- Trace fixes inside the riverside box with a valid time text.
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
SELECT label, ts, lat, lon FROM points
