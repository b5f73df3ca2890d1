"""Trajectory jobs over the GPS trace: resampling, week keys, ids, order and the flagship."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.functions.time import calendar_columns, floor_time
from trajlens.operators import trajectories as tr
from trajlens.plans.points import dataset_points
from trajlens.storage import publish


def trajectory_table(spark: SparkSession, data_dir: str, resolution: str = "10min",
                     min_points: int = 2) -> DataFrame:
    """The trace's user-week trajectories; the kept user-weeks are stored on the way."""
    return tr.to_trajectories(dataset_points(spark, data_dir), resolution, min_points)


def build_trajectories(spark: SparkSession, data_dir: str, resolution: str = "10min",
                       min_points: int = 2) -> DataFrame:
    """Cut each user's trace into weekly trajectories at ``resolution`` and store the table."""
    return publish(trajectory_table(spark, data_dir, resolution, min_points), "trajectories")


def checkin_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's check-ins as stored weekly trajectories that carry the venue category."""
    points = dataset_points(spark, data_dir, "checkin", ("category",))
    return publish(tr.to_trajectories(points, extras=("category",)), "checkin_trajectories")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trace point with its year, month, day, weekday, hour, minute and ISO week."""
    pts = dataset_points(spark, data_dir)
    cal = calendar_columns(F.col("ts"))
    return pts.select("label", "ts", *[cal[k].alias(k) for k in
                                       ("year", "month", "day", "weekday", "hour", "minute", "week")])


def time_floor(spark: SparkSession, data_dir: str, resolution: str = "10min") -> DataFrame:
    """Every trace point with its time floored to ``resolution`` counted from the epoch."""
    pts = dataset_points(spark, data_dir)
    return pts.select("label", "ts", floor_time(F.col("ts"), resolution).alias("bucket"))


def resample_points(spark: SparkSession, data_dir: str, resolution: str = "10min") -> DataFrame:
    """Mean position and point count per user, hour and time bucket."""
    return tr.resample_points(dataset_points(spark, data_dir), resolution)


def filter_min_points(spark: SparkSession, data_dir: str, min_points: int = 2) -> DataFrame:
    """Resampled rows of user-weeks with at least ``min_points`` rows."""
    res = tr.resample_points(dataset_points(spark, data_dir))
    return tr.filter_min_points(res, min_points).select("label", "year", "week", "ts", "lat", "lon")


def order_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled rows numbered in time order within their user-week."""
    res = tr.resample_points(dataset_points(spark, data_dir))
    return tr.order_points(res).select("label", "ts", "year", "week", "seq")


def assign_tid(spark: SparkSession, data_dir: str, min_points: int = 2) -> DataFrame:
    """Dense 0-based trajectory id of every kept user-week, in key order."""
    res = tr.resample_points(dataset_points(spark, data_dir))
    kept = tr.filter_min_points(res, min_points)
    return tr.assign_tid(kept).select("label", "year", "week", "tid")
