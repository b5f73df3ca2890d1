"""Reading a layout from a folder of tables, validated against its declared schema.

A folder holds one table per layout, named ``<layout>.parquet`` (or a folder
of headerless tab-separated text files for ``fmt="tsv"``).  Reading with the
declared schema keeps types fixed and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trajlens.sources.schemas import LAYOUTS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


_WIDENS = {
    (T.IntegerType, T.LongType), (T.ShortType, T.LongType), (T.ShortType, T.IntegerType),
    (T.FloatType, T.DoubleType), (T.IntegerType, T.DoubleType), (T.LongType, T.DoubleType),
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = ".parquet" if fmt == "parquet" else ""
    return os.path.join(data_dir, f"{name}{suffix}")


def validate_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise unless every declared column is present with the same or a narrower type."""
    have = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{what}: missing column {field.name!r}")
        got = have[field.name]
        if got != field.dataType and (type(got), type(field.dataType)) not in _WIDENS:
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_layout(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                sep: str = "\t") -> DataFrame:
    """Read one raw layout with its declared schema.

    ``fmt="parquet"`` checks the stored footer against the schema (only the
    footer is read) and casts widened columns; ``fmt="tsv"`` / ``"csv"``
    reads headerless delimited text with the schema, an empty field being null.
    """
    if fmt == "parquet":
        stored = spark.read.parquet(path)
        validate_schema(stored.schema, schema, path)
        return stored.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt in ("tsv", "csv"):
        return (spark.read.schema(schema)
                .option("sep", sep if fmt == "tsv" else ",")
                .option("header", False)
                .option("mode", "PERMISSIVE")
                .csv(path))
    raise ValueError(f"unknown format {fmt!r}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the named layout from a folder of tables."""
    return read_layout(spark, table_path(data_dir, name, fmt), LAYOUTS[name], fmt)


@dataclass(frozen=True)
class Box:
    """A named bounding box in degrees; ``east < west`` means it crosses the 180th meridian."""

    name: str
    south: float
    north: float
    west: float
    east: float

    @property
    def wraps(self) -> bool:
        return self.east < self.west


def lookup_box(boxes: DataFrame, name: str) -> Box:
    """Fetch one named box as constants.

    The box table is a small dimension and one row is fetched by key, so the
    bounds become literals that Catalyst can push into the point scans.
    """
    rows = boxes.filter(F.col("name") == name).select("name", "south", "north", "west", "east").take(2)
    if len(rows) != 1:
        raise KeyError(f"expected exactly one box named {name!r}, found {len(rows)}")
    r = rows[0]
    return Box(r["name"], float(r["south"]), float(r["north"]), float(r["west"]), float(r["east"]))


def read_box(spark: SparkSession, data_dir: str, name: str) -> Box:
    return lookup_box(read_table(spark, data_dir, "city_boxes"), name)
