"""Grid jobs: sizing grids over the city boxes, cell assignment, counts and frequency maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.functions.time import date_text, time_text
from trajlens.operators import grid as g
from trajlens.operators.trajectories import to_trajectories
from trajlens.plans.points import SENSOR_BOX, TRACE_BOX, dataset_points, trace_point_table
from trajlens.sources import sensor
from trajlens.sources.sinks import write_csv
from trajlens.sources.tables import read_table


def grid_of(spark: SparkSession, data_dir: str, name: str) -> g.Grid:
    return g.lookup_grid(g.grid_spec(read_table(spark, data_dir, "city_boxes")), name)


def grid_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell counts and steps of a 300 m grid over every city box."""
    spec = g.grid_spec(read_table(spark, data_dir, "city_boxes"))
    return spec.select("name", "n_rows", "n_cols", "step_lat", "step_lon")


def trace_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace points with their cell, in one pass over the trace whose scan skips rows outside the box."""
    return g.grid_assign(trace_point_table(spark, data_dir), grid_of(spark, data_dir, TRACE_BOX))


def grid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trace point with its grid cell counted from the north-east corner."""
    return trace_cells(spark, data_dir).select("label", "ts", "cell_row", "cell_col")


def cell_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per grid cell and the largest count."""
    return g.cell_frequency(trace_cells(spark, data_dir))


def frequency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell counts as a wide zero-filled matrix over observed rows and columns."""
    return g.frequency_matrix(g.cell_frequency(trace_cells(spark, data_dir)))


def frequency_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell counts scaled to [0, 1] as a logarithm in base the largest count."""
    return g.frequency_log(g.cell_frequency(trace_cells(spark, data_dir)))


def frequency_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project's logit form and the true log-odds of the log-scaled frequencies."""
    return g.frequency_logit(g.frequency_log(g.cell_frequency(trace_cells(spark, data_dir))))


def grid_export_all_users(spark: SparkSession, data_dir: str, mode: str = "errorifexists",
                          path: str | None = None) -> DataFrame:
    """Every sanitized phone-log reading on the lakeside grid, exported as a headed CSV.

    With ``path`` the CSV goes there with ``mode`` (``overwrite`` or
    ``append``); without it, to a new folder under the work folder.
    """
    fixes = read_table(spark, data_dir, "sensor_fixes")
    records = read_table(spark, data_dir, "sensor_records")
    log = sensor.sanitize(fixes, records)
    cells = g.grid_assign(log, grid_of(spark, data_dir, SENSOR_BOX), lat="Latitude", lon="Longitude",
                          row_name="Row", col_name="Column")
    out = cells.select("UID", date_text(F.col("DateTime")).alias("Date"),
                       time_text(F.col("DateTime")).alias("Time"), "Row", "Column")
    target = write_csv(out, path or "exports/grid_all_users", mode=mode, fresh=path is None)
    return spark.read.option("header", True).schema(out.schema).csv(target)


def user_home_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most visited night-time grid cell."""
    return g.home_cells(trace_cells(spark, data_dir))


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination counts of moves between grid cells along trajectories."""
    traj = to_trajectories(dataset_points(spark, data_dir))
    cells = g.grid_assign(traj, grid_of(spark, data_dir, TRACE_BOX))
    return g.cell_transitions(cells)

