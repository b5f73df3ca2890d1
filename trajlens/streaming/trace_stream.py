"""The GPS trace as a stream: a deduplicated point table and running per-user-week counts.

Rows may arrive late by any amount, so no watermark drops them.  Instead of
keeping every point ever seen in streaming state, each micro-batch is merged
into stored tables in ``foreachBatch``:

* points: the batch's distinct valid points minus those already stored
  (an anti-join restricted to the days the batch touches), appended;
* counts: for every (user, year, week) key the batch touches, the counts are
  recomputed from the stored points and appended as a new snapshot tagged
  with the batch id; the current value of a key is its latest snapshot.

Both steps are idempotent, so a batch replayed after a failure changes
nothing, and the query's checkpoint lets a stopped run resume where it
left off.  The result does not depend on how the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajlens.functions.time import resample_time
from trajlens.sources.schemas import GPS_TRACE
from trajlens.sources.tables import Box
from trajlens.sources.trace import trace_points
from trajlens.storage import path_exists

POINT_KEY = ["label", "ts", "lat", "lon"]
WEEK_KEY = ["label", "year", "week"]
STORED_POINTS = "label long, ts timestamp_ntz, lat double, lon double, day date"


def read_trace_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The trace files under ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(GPS_TRACE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.option("sep", "\t").option("header", False).csv(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The point table; a table that has no file yet reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_POINTS)
    return spark.read.schema(STORED_POINTS).parquet(path)


def merge_points(batch: DataFrame, table_path: str, box: Box | None) -> None:
    """Append the batch's distinct valid points that the table does not hold yet."""
    spark = batch.sparkSession
    pts = trace_points(batch, box).dropDuplicates(POINT_KEY).withColumn("day", F.to_date("ts"))
    days = pts.select("day").distinct()
    existing = _stored(spark, table_path).join(days, "day", "left_semi").select(*POINT_KEY, "day")
    pts = pts.join(existing, POINT_KEY + ["day"], "left_anti")
    pts.write.mode("append").partitionBy("day").parquet(table_path)


def week_counts(points: DataFrame, resolution: str = "10min") -> DataFrame:
    """Distinct points, distinct (hour, bucket) pairs and first/last time per user-week."""
    keyed = points.select(*POINT_KEY, F.year("ts").alias("year"), F.weekofyear("ts").alias("week"),
                          resample_time(F.col("ts"), resolution).alias("_bucket"))
    return keyed.groupBy(*WEEK_KEY).agg(
        F.count(F.lit(1)).alias("n_points"), F.count_distinct("_bucket").alias("n_buckets"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def stream_points(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  box: Box | None, counts_path: str | None = None, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None):
    """Start the stream; returns the running ``StreamingQuery`` (``availableNow`` trigger)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        merge_points(batch, table_path, box)
        if counts_path is None:
            return
        # Every user-week the batch touches is recomputed from the stored points,
        # whether its rows were new or repeats, so a replay writes the same values.
        touched = (trace_points(batch, box)
                   .select("label", F.year("ts").alias("year"), F.weekofyear("ts").alias("week")).distinct())
        monday = F.to_date(F.date_trunc("week", "ts"))
        days = trace_points(batch, box).select(F.explode(F.sequence(monday, F.date_add(monday, 6))).alias("day"))
        recent = _stored(bs, table_path).join(days.distinct(), "day", "left_semi")   # reads these days' folders only
        stored = recent.withColumn("year", F.year("ts")).withColumn("week", F.weekofyear("ts"))
        affected = stored.join(touched, WEEK_KEY, "left_semi").select(*POINT_KEY)
        snap = week_counts(affected).withColumn("batch_id", F.lit(batch_id).cast("long"))
        snap.write.mode("append").parquet(counts_path)

    stream = read_trace_stream(spark, source, fmt, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_points(spark: SparkSession, table_path: str) -> DataFrame:
    return _stored(spark, table_path).select(*POINT_KEY)


def read_week_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest snapshot of every user-week."""
    snaps = spark.read.parquet(counts_path)
    latest = F.max_by(F.struct("n_points", "n_buckets", "first_ts", "last_ts"), "batch_id")
    return snaps.groupBy(*WEEK_KEY).agg(latest.alias("s")).select(
        *WEEK_KEY, "s.n_points", "s.n_buckets", "s.first_ts", "s.last_ts")
