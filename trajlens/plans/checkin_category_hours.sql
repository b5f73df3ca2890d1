-- Check-ins and distinct users per category code and hour.
WITH codes AS (
    SELECT category_id, CAST(row_number() OVER (ORDER BY category_id) - 1 AS INTEGER) AS category
    FROM (SELECT DISTINCT category_id FROM checkins WHERE category_id IS NOT NULL)
), checkin_pts AS (
    SELECT c.user_id AS label,
           timezone('UTC', try_strptime(substr(c.utc_time, 5), '%b %d %H:%M:%S %z %Y')) AS ts,
           c.lat, c.lon, k.category
    FROM checkins c JOIN codes k ON c.category_id = k.category_id
    WHERE try_strptime(substr(c.utc_time, 5), '%b %d %H:%M:%S %z %Y') IS NOT NULL
)
SELECT category, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS checkins, count(DISTINCT label) AS users
FROM checkin_pts GROUP BY 1, 2
