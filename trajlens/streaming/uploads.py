"""A trajectory table that is kept up to date as uploads of points arrive.

The store holds each user-week's resampled rows with the *sums* and the number
of the points behind them.  Sums of two uploads add up, so an upload is merged
with the stored rows of the user-weeks it touches, whatever its order, and all
other user-weeks stay as they are.

Every merge writes the touched user-weeks whole into a run folder of its own
and then its marker, which names the uploads it covers.  The latest run that
holds a user-week is the valid one.  So a merge stopped midway changes
nothing, an upload delivered again is recognized by its name and not even
read, and ``compact`` gathers what is valid when the runs have become many.
Uploads to one store are merged one after the other.
"""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajlens.functions.time import resample_time
from trajlens.operators.trajectories import DEFAULT_RESOLUTION, KEY, add_week_key
from trajlens.storage import COMPLETE_MARKER, complete_runs, run_name, write_marker

ROWS = "label long, ts timestamp_ntz, seq int, lat_sum double, lon_sum double, n long, size int, year int, week int"


def _runs(spark: SparkSession, store: str) -> dict[str, list[str]]:
    """The runs to read, oldest first, and the uploads each covers; a compacted run replaces all before it."""
    found = complete_runs(spark, store)
    start = max((run for run, about in found.items() if about["whole"]), default="")
    return {run: about["uploads"] for run, about in found.items() if run >= start}


def _valid_rows(spark: SparkSession, runs: list[str], touched: DataFrame | None = None) -> DataFrame:
    """The latest rows of every user-week, or of those in ``touched``.

    Folders are partitioned by year and week, so only touched weeks are read.
    """
    if not runs:
        return spark.createDataFrame([], ROWS)
    def read(table: str, schema: str) -> DataFrame:
        parts = [spark.read.schema(schema).parquet(f"{run}/{table}").withColumn("_run", F.lit(i)) for i, run in enumerate(runs)]
        part = reduce(DataFrame.unionByName, parts)
        return part if touched is None else part.join(touched, list(KEY), "left_semi")
    if len(runs) == 1:
        return read("rows", ROWS).drop("_run")
    latest = read("user_weeks", "label long, year int, week int").groupBy(*KEY).agg(F.max("_run").alias("_run"))
    return read("rows", ROWS).join(latest, [*KEY, "_run"], "left_semi").drop("_run")


def _write(rows: DataFrame, store: str, uploads: list[str], whole: bool) -> None:
    run = os.path.join(store, run_name())
    rows.write.partitionBy("year", "week").parquet(f"{run}/rows")
    spark = rows.sparkSession
    spark.read.schema(ROWS).parquet(f"{run}/rows").where("seq = 0").select(*KEY).write.partitionBy("year", "week").parquet(
        f"{run}/user_weeks")
    write_marker(spark, f"{run}/{COMPLETE_MARKER}", json.dumps({"uploads": uploads, "whole": whole}))


def merge_upload(points: DataFrame, upload: str, store: str, resolution: str = DEFAULT_RESOLUTION) -> bool:
    """Merge the points ``label, ts, lat, lon`` of one upload into the store; False if it was merged before.

    Points without user or time are left out.  Repeated points count each
    time.  A store keeps to one ``resolution``.
    """
    spark = points.sparkSession
    runs = _runs(spark, store)
    if any(upload in covered for covered in runs.values()):
        return False
    new = add_week_key(points.where("label IS NOT NULL AND ts IS NOT NULL").select(
        "label", resample_time(F.col("ts"), resolution).alias("ts"), F.col("lat").alias("lat_sum"), F.col("lon").alias("lon_sum"),
        F.lit(1).cast("long").alias("n")))
    sums = lambda df: df.groupBy(*KEY, "ts").agg(*[F.sum(c).alias(c) for c in ("lat_sum", "lon_sum", "n")])
    new = sums(new)     # at most a row per bucket from here on, however many points a user has
    old = _valid_rows(spark, list(runs), new.select(*KEY).distinct()).select(*new.columns)
    week = Window.partitionBy(*KEY)
    numbered = (sums(old.unionByName(new)).withColumn("seq", (F.row_number().over(week.orderBy("ts")) - 1).cast("int"))
                .withColumn("size", F.count("*").over(week).cast("int")))
    _write(numbered, store, [upload], whole=False)
    return True


def compact(spark: SparkSession, store: str) -> None:
    """Write all valid rows into one run, which later reads and merges begin with."""
    runs = _runs(spark, store)
    _write(_valid_rows(spark, list(runs)), store, [u for covered in runs.values() for u in covered], whole=True)


def stored_trajectories(spark: SparkSession, store: str, min_points: int = 2) -> DataFrame:
    """The user-weeks with at least ``min_points`` rows: ``label, year, week, seq, ts, lat, lon, n``.

    ``lat`` and ``lon`` are the means over the ``n`` points of a row.  There is
    no ``tid``: a new user-week would change the number of all that follow.
    """
    return _valid_rows(spark, list(_runs(spark, store))).where(F.col("size") >= min_points).select(
        *KEY, "seq", "ts", (F.col("lat_sum") / F.col("n")).alias("lat"), (F.col("lon_sum") / F.col("n")).alias("lon"), "n")
