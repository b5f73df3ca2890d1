-- Cell counts and degree steps of a 300 m grid over every city box.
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
)
SELECT name, n_rows, n_cols, step_lat, step_lon FROM grid
