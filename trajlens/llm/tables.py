"""The corpus tables these operators read, by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of the folder, all columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
