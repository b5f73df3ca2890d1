"""File-layout jobs: cleaned track lines and the user/month folder layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trajlens.plans.points import dataset_points
from trajlens.sources import layout, tracks
from trajlens.sources.tables import read_table
from trajlens.storage import fresh_path


def clean_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track-file line trimmed with inner white space collapsed, also written as text."""
    lines = read_table(spark, data_dir, "track_lines")
    cleaned = tracks.clean_whitespace(lines).select("user_dir", "file_name", "line_no", "line")
    tracks.write_lines(cleaned, fresh_path(spark, "exports/clean_lines"))
    return cleaned


def user_month_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace points stored one folder per user and month, read back with both taken from the path."""
    path = fresh_path(spark, "layout/user_month")
    layout.write_user_month(dataset_points(spark, data_dir), path)
    return layout.read_user_month(spark, path)
