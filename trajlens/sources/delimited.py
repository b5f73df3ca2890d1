"""Headerless delimited text with caller-given column names and types, and point CSVs with a header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trajlens.functions.time import date_text, parse_wallclock, time_text

_TYPES = {"bigint": T.LongType(), "long": T.LongType(), "int": T.IntegerType(), "integer": T.IntegerType(),
          "double": T.DoubleType(), "float": T.FloatType(), "string": T.StringType(),
          "boolean": T.BooleanType()}


def scan_delimited(spark: SparkSession, path: str, names: Sequence[str], types: Sequence[str],
                   delimiter: str = "\t") -> DataFrame:
    """Read headerless delimited text; an empty field reads as null, a bad value as null."""
    if len(names) != len(types):
        raise ValueError("names and types differ in length")
    schema = T.StructType([T.StructField(n, _TYPES[t.lower()]) for n, t in zip(names, types)])
    return (spark.read.schema(schema).option("sep", delimiter).option("header", False)
            .option("mode", "PERMISSIVE").csv(path))


def write_delimited(df: DataFrame, path: str, delimiter: str = "\t") -> None:
    """Write headerless delimited text, nulls as empty fields."""
    (df.write.mode("errorifexists").option("sep", delimiter).option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_points_csv(points: DataFrame, path: str, split_time: bool = True) -> None:
    """Write points with a header: ``label,date,time,lat,lon`` or ``label,datetime,lat,lon``."""
    if split_time:
        out = points.select("label", date_text(F.col("ts")).alias("date"),
                            time_text(F.col("ts")).alias("time"), "lat", "lon")
    else:
        out = points.select("label", F.left(F.col("ts").cast("string"), F.lit(19)).alias("datetime"), "lat", "lon")
    out.write.mode("errorifexists").option("header", True).csv(path)


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed point CSV with a header; time is ``datetime`` or a ``date`` and ``time`` pair."""
    raw = spark.read.option("header", True).csv(path)
    cols = set(raw.columns)
    if {"date", "time"} <= cols:
        text = F.concat_ws(" ", F.col("date"), F.col("time"))
    elif "datetime" in cols:
        text = F.col("datetime")
    else:
        raise ValueError(f"{path}: no datetime or date/time columns")
    return raw.select(F.col("label").cast("long").alias("label"),
                      parse_wallclock(text, "yyyy-MM-dd HH:mm:ss[.SSS]").alias("ts"),
                      F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
