-- Points per grid cell and the largest count.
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
), grid AS (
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
), cells AS (
    SELECT p.label, p.ts,
           CAST(round_even((g.north - p.lat) / g.step_lat, 0) AS INTEGER) AS cell_row,
           CAST(round_even((g.east - p.lon) / g.step_lon, 0) AS INTEGER) AS cell_col
    FROM points p, grid g
    WHERE g.name = 'riverside'
      AND round_even((g.north - p.lat) / g.step_lat, 0) BETWEEN 0 AND g.n_rows
      AND round_even((g.east - p.lon) / g.step_lon, 0) BETWEEN 0 AND g.n_cols
), freq AS (
    SELECT cell_row, cell_col, count(*) AS n FROM cells GROUP BY 1, 2
), freqmax AS (
    SELECT f.*, m.max_n FROM freq f, (SELECT max(n) AS max_n FROM freq) m
)
SELECT cell_row, cell_col, n, max_n FROM freqmax
