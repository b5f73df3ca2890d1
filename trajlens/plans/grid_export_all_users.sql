-- Sanitized phone-log readings on the lakeside grid: user, date, time, row, column.
WITH grid AS (
    SELECT name, south, north, west, east, n_rows, n_cols,
           CASE WHEN n_rows > 0 THEN (north - south) / n_rows END AS step_lat,
           CASE WHEN n_cols > 0 THEN (east - west) / n_cols END AS step_lon
    FROM (
        SELECT *,
               CAST(ceil(ceil(round_even(2 * 6371 * asin(sqrt(
                   pow(sin(0.0 / 2), 2)
                   + cos(radians(north)) * cos(radians(north)) * pow(sin((radians(east) - radians(west)) / 2), 2)
               )) * 100, 0) / 100 * 0.62137) / (300 * 0.00062137119)) AS INTEGER) AS n_rows,
               CAST(ceil(ceil(round_even(2 * 6371 * asin(sqrt(
                   pow(sin((radians(north) - radians(south)) / 2), 2)
                   + cos(radians(south)) * cos(radians(north)) * pow(sin(0.0 / 2), 2)
               )) * 100, 0) / 100 * 0.62137) / (300 * 0.00062137119)) AS INTEGER) AS n_cols
        FROM city_boxes
    )
), log AS (
    SELECT r.label AS uid, make_timestamp(f.unix * 1000000) AS dt, f.lat, f.lon
    FROM sensor_fixes f JOIN sensor_records r ON f.rid = r.rid AND r.type = 'gps'
)
SELECT l.uid AS UID, strftime(l.dt, '%Y-%m-%d') AS Date, strftime(l.dt, '%H:%M:%S') AS Time,
       CAST(round_even((g.north - l.lat) / g.step_lat, 0) AS INTEGER) AS "Row",
       CAST(round_even((g.east - l.lon) / g.step_lon, 0) AS INTEGER) AS "Column"
FROM log l, grid g
WHERE g.name = 'lakeside'
  AND round_even((g.north - l.lat) / g.step_lat, 0) BETWEEN 0 AND g.n_rows
  AND round_even((g.east - l.lon) / g.step_lon, 0) BETWEEN 0 AND g.n_cols
