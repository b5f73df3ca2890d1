"""Grids over city boxes, cell counts, frequency scaling and cell-to-cell flows.

Cells are counted from the box's north-east corner: ``cell_row`` grows
southwards and ``cell_col`` westwards.  The row count is sized from the
east-west extent and the column count from the north-south extent, which
keeps grids comparable with earlier exports of this layout; rounding to the
nearest cell admits points up to half a cell outside the box and gives
``n + 1`` cells per axis.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajlens.functions.geo import cell_size_miles, haversine_miles

DEFAULT_CELL_METRES = 300.0
LOGIT_EPS = 1e-7


def grid_spec(boxes: DataFrame, cell_metres: float = DEFAULT_CELL_METRES) -> DataFrame:
    """Cell counts and degree steps of a grid over every box.

    ``n_rows = ceil(ceil(miles(NW, NE)) / cell)``, ``n_cols = ceil(ceil(miles(SW, NW)) / cell)``,
    ``step_lat = (north - south) / n_rows``, ``step_lon = (east - west) / n_cols``;
    a zero count gives null steps.
    """
    cell = F.lit(cell_size_miles(cell_metres))
    ew = haversine_miles(F.col("north"), F.col("west"), F.col("north"), F.col("east"))
    ns = haversine_miles(F.col("south"), F.col("west"), F.col("north"), F.col("west"))
    n_rows = F.ceil(F.ceil(ew) / cell).cast("int")
    n_cols = F.ceil(F.ceil(ns) / cell).cast("int")
    return (boxes.select("name", "south", "north", "west", "east",
                         n_rows.alias("n_rows"), n_cols.alias("n_cols"))
            .withColumn("step_lat", F.when(F.col("n_rows") > 0,
                                           (F.col("north") - F.col("south")) / F.col("n_rows")))
            .withColumn("step_lon", F.when(F.col("n_cols") > 0,
                                           (F.col("east") - F.col("west")) / F.col("n_cols"))))


@dataclass(frozen=True)
class Grid:
    name: str
    north: float
    east: float
    n_rows: int
    n_cols: int
    step_lat: float
    step_lon: float


def lookup_grid(spec: DataFrame, name: str) -> Grid:
    """One named grid as constants (a single row fetched by key)."""
    rows = spec.filter(F.col("name") == name).take(2)
    if len(rows) != 1 or rows[0]["step_lat"] is None or rows[0]["step_lon"] is None:
        raise KeyError(f"no usable grid named {name!r}")
    r = rows[0]
    return Grid(r["name"], r["north"], r["east"], r["n_rows"], r["n_cols"], r["step_lat"], r["step_lon"])


def cell_of(grid: Grid, lat: Column, lon: Column) -> tuple[Column, Column]:
    """(row, col) of a position: half-even rounding of the offsets from the north-east corner."""
    row = F.rint((F.lit(grid.north) - lat) / F.lit(grid.step_lat))
    col = F.rint((F.lit(grid.east) - lon) / F.lit(grid.step_lon))
    return row, col


def on_grid(grid: Grid, row: Column, col: Column) -> Column:
    return row.between(0, grid.n_rows) & col.between(0, grid.n_cols)


def grid_assign(points: DataFrame, grid: Grid, lat: str = "lat", lon: str = "lon",
                row_name: str = "cell_row", col_name: str = "cell_col") -> DataFrame:
    """Points with their cell; points off the grid are dropped."""
    row, col = cell_of(grid, F.col(lat), F.col(lon))
    return (points.withColumn(row_name, row).withColumn(col_name, col)
            .filter(on_grid(grid, F.col(row_name), F.col(col_name)))
            .withColumn(row_name, F.col(row_name).cast("int"))
            .withColumn(col_name, F.col(col_name).cast("int")))


def cell_frequency(cells: DataFrame) -> DataFrame:
    """Points per cell ``n`` (repeats count) and the largest count ``max_n`` on every row.

    The per-cell count is a partially aggregated hash aggregate; the maximum
    is a scalar subquery over those counts.
    """
    counts = cells.groupBy("cell_row", "cell_col").agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.max("n")).scalar()
    return counts.withColumn("max_n", top)


def frequency_matrix(counts: DataFrame, prefix: str = "c") -> DataFrame:
    """Wide zero-filled matrix: one row per observed ``cell_row``, one column per observed ``cell_col``.

    The observed column values are fetched first; there are at most
    ``n_cols + 1`` of them, a bound the grid fixes.
    """
    cols = sorted(r[0] for r in counts.select("cell_col").distinct().collect())
    wide = counts.groupBy("cell_row").pivot("cell_col", cols).agg(F.sum("n"))
    renamed = [F.coalesce(F.col(str(c)), F.lit(0)).cast("long").alias(f"{prefix}{c}") for c in cols]
    return wide.select("cell_row", *renamed)


def frequency_log(freq: DataFrame) -> DataFrame:
    """``p = ln(n) / ln(max_n)`` for ``n > 0`` and ``max_n > 1``, else 0; cells keep their coordinates."""
    ok = (F.col("n") > 0) & (F.col("max_n") > 1)
    p = F.when(ok, F.ln(F.col("n")) / F.ln(F.col("max_n"))).otherwise(F.lit(0.0))
    return freq.select("cell_row", "cell_col", p.alias("p"))


def frequency_logit(logs: DataFrame, eps: float = LOGIT_EPS) -> DataFrame:
    """The project's logit form ``v = ln(p + eps / (1 + eps - p))`` and the true log-odds."""
    p, e = F.col("p"), F.lit(eps)
    v = F.ln(p + e / (F.lit(1.0) + e - p))
    odds = F.ln((p + e) / (F.lit(1.0) - p + e))
    return logs.select("cell_row", "cell_col", v.alias("v"), odds.alias("log_odds"))


def home_cells(cells: DataFrame, night_hours: tuple[int, ...] = (22, 23, 0, 1, 2, 3, 4, 5)) -> DataFrame:
    """Each user's most visited night cell, ties to the smallest (row, col), with its share.

    The hour comes from an ``hour`` column when the rows have one, else from ``ts``.

    Two partially aggregated group-bys: per (user, cell), then per user with
    a ``max`` over a struct, so a heavy user is combined map-side.
    """
    hour = F.col("hour") if "hour" in cells.columns else F.hour("ts")
    night = cells.filter(hour.isin(*night_hours))
    per_cell = night.groupBy("label", "cell_row", "cell_col").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", (-F.col("cell_row")).alias("nr"), (-F.col("cell_col")).alias("nc")))
    per_user = per_cell.groupBy("label").agg(best.alias("b"), F.sum("n").alias("total"))
    return per_user.select("label", (-F.col("b.nr")).cast("int").alias("cell_row"),
                           (-F.col("b.nc")).cast("int").alias("cell_col"), F.col("b.n").alias("n"),
                           (F.col("b.n") / F.col("total")).alias("share"))


def cell_transitions(cells: DataFrame) -> DataFrame:
    """Moves between consecutive kept cells of each trajectory, counted per (from, to) pair.

    The previous cell comes from a window per ``tid`` ordered by ``seq``;
    a trajectory holds at most one row per time bucket of its week, which
    bounds every window partition.
    """
    w = Window.partitionBy("tid").orderBy("seq")
    moves = (cells.select("tid", "label", "seq",
                          F.lag("cell_row").over(w).alias("from_row"),
                          F.lag("cell_col").over(w).alias("from_col"),
                          F.col("cell_row").alias("to_row"), F.col("cell_col").alias("to_col"))
             .filter(F.col("from_row").isNotNull()))
    return (moves.groupBy("from_row", "from_col", "to_row", "to_col")
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("label").alias("users")))
