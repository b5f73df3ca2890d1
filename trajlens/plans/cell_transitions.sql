-- Counts of moves between consecutive kept grid cells along trajectories.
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
), keyed AS (
    SELECT *, year(ts) AS year, weekofyear(ts) AS week,
           count(*) OVER (PARTITION BY label, year(ts), weekofyear(ts)) AS cnt
    FROM res
), traj AS (
    SELECT label,
           CAST(dense_rank() OVER (ORDER BY label, year, week) - 1 AS BIGINT) AS tid,
           CAST(row_number() OVER (PARTITION BY label, year, week ORDER BY ts) - 1 AS INTEGER) AS seq,
           ts, lat, lon,
           CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
           CAST(hour(ts) AS INTEGER) AS hour
    FROM keyed WHERE cnt >= 2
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
), tcells AS (
    SELECT t.tid, t.label, t.seq,
           CAST(round_even((g.north - t.lat) / g.step_lat, 0) AS INTEGER) AS cell_row,
           CAST(round_even((g.east - t.lon) / g.step_lon, 0) AS INTEGER) AS cell_col
    FROM traj t, grid g
    WHERE g.name = 'riverside'
      AND round_even((g.north - t.lat) / g.step_lat, 0) BETWEEN 0 AND g.n_rows
      AND round_even((g.east - t.lon) / g.step_lon, 0) BETWEEN 0 AND g.n_cols
), moves AS (
    SELECT label, lag(cell_row) OVER w AS from_row, lag(cell_col) OVER w AS from_col,
           cell_row AS to_row, cell_col AS to_col
    FROM tcells WINDOW w AS (PARTITION BY tid ORDER BY seq)
)
SELECT from_row, from_col, to_row, to_col, count(*) AS moves, count(DISTINCT label) AS users
FROM moves WHERE from_row IS NOT NULL GROUP BY 1, 2, 3, 4
