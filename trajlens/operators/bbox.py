"""Box filters and the point-to-region range join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajlens.functions.geo import in_box
from trajlens.sources.tables import Box


def filter_bbox(df: DataFrame, box: Box, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows inside the box, all edges inclusive; handles boxes that cross 180 degrees."""
    return df.filter(in_box(lat, lon, box.south, box.north, box.west, box.east))


def join_regions(points: DataFrame, boxes: DataFrame, strip_degrees: float = 1.0,
                 lat: str = "lat", lon: str = "lon", out: str = "region") -> DataFrame:
    """Tag each point with every box that contains it: one row per (point, box).

    A range join written as an equi-join: every box is listed once per
    latitude strip it overlaps, every point carries its own strip, and the
    box predicate is checked on the matching pairs only.  The join is on a
    key, so the planner broadcasts the box side when its measured size allows
    and falls back to a sort-merge join (with skew splitting) when not.
    """
    strip = F.lit(float(strip_degrees))
    listed = boxes.select(
        F.col("name").alias(out), "south", "north", "west", "east",
        F.explode(F.sequence(F.floor(F.col("south") / strip), F.floor(F.col("north") / strip)))
        .alias("_strip"))
    keyed = points.withColumn("_strip", F.floor(F.col(lat) / strip))
    joined = keyed.join(listed, "_strip", "inner")
    inside = in_box(F.col(lat), F.col(lon), F.col("south"), F.col("north"), F.col("west"), F.col("east"))
    return joined.filter(inside).select(*points.columns, out)
