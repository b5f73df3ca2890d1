-- Points of all four sources, without their own boxes, tagged with each city box containing them.
WITH codes AS (
    SELECT category_id, CAST(row_number() OVER (ORDER BY category_id) - 1 AS INTEGER) AS category
    FROM (SELECT DISTINCT category_id FROM checkins WHERE category_id IS NOT NULL)
), checkin_pts AS (
    SELECT c.user_id AS label,
           timezone('UTC', try_strptime(substr(c.utc_time, 5), '%b %d %H:%M:%S %z %Y')) AS ts,
           c.lat, c.lon, k.category
    FROM checkins c JOIN codes k ON c.category_id = k.category_id
    WHERE try_strptime(substr(c.utc_time, 5), '%b %d %H:%M:%S %z %Y') IS NOT NULL
), tbox AS (
    SELECT south, north, west, east FROM city_boxes WHERE name = 'red_plain'
), tparts AS (
    SELECT user_dir, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS p FROM track_lines
), tparsed AS (
    SELECT CAST(user_dir AS BIGINT) AS label, len(p) AS nf,
           TRY_CAST(p[1] AS DOUBLE) AS lat, TRY_CAST(p[2] AS DOUBLE) AS lon,
           CASE WHEN regexp_full_match(p[6], '\d{4}-\d{2}-\d{2}') AND regexp_full_match(p[7], '\d{2}:\d{2}:\d{2}')
                THEN try_strptime(p[6] || ' ' || p[7], '%Y-%m-%d %H:%M:%S') END AS ts
    FROM tparts
), track_all AS (
    SELECT label, ts, lat, lon FROM tparsed
    WHERE nf = 7 AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL AND label IS NOT NULL
), track_pts AS (
    SELECT t.* FROM track_all t, tbox b
    WHERE t.lat BETWEEN b.south AND b.north AND t.lon BETWEEN b.west AND b.east
), raw_trace AS (
    SELECT 'trace' AS source, label,
           try_strptime(datetime, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) AS ts, lat, lon
    FROM gps_trace WHERE label IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), raw_sensor AS (
    SELECT 'sensor' AS source, label, ts, lat, lon FROM (
        SELECT f.rid, r.label, make_timestamp(f.unix * 1000000) AS ts, f.lat, f.lon,
               row_number() OVER (PARTITION BY f.rid ORDER BY make_timestamp(f.unix * 1000000), r.label, f.lat, f.lon) AS rn
        FROM sensor_fixes f JOIN sensor_records r ON f.rid = r.rid AND r.type = 'gps'
    ) WHERE rn = 1
), allpts AS (
    SELECT * FROM raw_trace WHERE ts IS NOT NULL
    UNION ALL SELECT * FROM raw_sensor
    UNION ALL SELECT 'checkin', label, ts, lat, lon FROM checkin_pts
    UNION ALL SELECT 'track', label, ts, lat, lon FROM track_all
), tagged AS (
    SELECT p.*, b.name AS region FROM allpts p, city_boxes b
    WHERE p.lat BETWEEN b.south AND b.north
      AND CASE WHEN b.west <= b.east THEN p.lon BETWEEN b.west AND b.east
               ELSE p.lon >= b.west OR p.lon <= b.east END
)
SELECT source, label, ts, lat, lon, region FROM tagged
