"""Phone-log jobs: record types, the reading-to-user join, duplicate readings and epoch times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.functions.time import date_text, from_epoch_seconds, time_text
from trajlens.operators.bbox import filter_bbox as box_filter
from trajlens.plans.points import SENSOR_BOX
from trajlens.sources import sensor
from trajlens.sources.tables import read_box, read_table


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone-log readings inside the lakeside box, edges inclusive."""
    fixes = read_table(spark, data_dir, "sensor_fixes")
    return box_filter(fixes, read_box(spark, data_dir, SENSOR_BOX)).select("rid", "unix", "lon", "lat")


def filter_record_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phone log's GPS records."""
    return sensor.filter_record_type(read_table(spark, data_dir, "sensor_records"))


def join_fix_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each GPS reading with the user of its record."""
    return sensor.join_fix_user(read_table(spark, data_dir, "sensor_fixes"),
                                read_table(spark, data_dir, "sensor_records"))


def dedup_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per record id, the earliest."""
    return sensor.dedup_fixes(read_table(spark, data_dir, "sensor_fixes"))


def epoch_to_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record epoch seconds as a UTC time with ``Date`` and ``Time`` texts."""
    recs = read_table(spark, data_dir, "sensor_records")
    ts = from_epoch_seconds(F.col("time"))
    return recs.select("rid", ts.alias("ts"), date_text(ts).alias("Date"),
                       time_text(ts).alias("Time"))
