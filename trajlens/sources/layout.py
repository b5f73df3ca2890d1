"""Point tables stored in one folder per user and month, and read back from the paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_user_month(points: DataFrame, path: str) -> None:
    """Store points under ``label=<user>/month=<yyyy_MM>/``.

    The rows are range-partitioned on (label, month, ts) first, so each task
    writes a contiguous run of folders (few files per folder) and a heavy
    user's months are spread over several tasks.
    """
    staged = points.withColumn("month", F.translate(F.left(F.col("ts").cast("string"), F.lit(7)), "-", "_"))
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (staged.repartitionByRange(n, "label", "month", "ts")
     .write.mode("errorifexists").partitionBy("label", "month").parquet(path))


def read_user_month(spark: SparkSession, path: str) -> DataFrame:
    """Read the folders back; ``label`` and ``month`` come from the folder names only."""
    schema = T.StructType([
        T.StructField("ts", T.TimestampNTZType()), T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()), T.StructField("label", T.LongType()),
        T.StructField("month", T.StringType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(
        "label", "month", "ts", "lat", "lon")
