"""The uploaded GPS trace: ``label, datetime, lon, lat`` (longitude first)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajlens.functions.geo import in_box
from trajlens.functions.time import parse_wallclock
from trajlens.sources.tables import Box

TRACE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSS]"


def trace_points(trace: DataFrame, box: Box | None = None) -> DataFrame:
    """Typed points ``label, ts, lat, lon`` of the trace rows that pass the point rules.

    A row passes with a non-null label and coordinates, a time text of the
    form ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to three
    digits, and (when a box is given) a position inside the box with all
    edges inclusive.  Repeated rows stay repeated.
    """
    ts = parse_wallclock(F.col("datetime"), TRACE_TIME_PATTERN)
    cond = F.col("label").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    if box is not None:
        cond = cond & in_box("lat", "lon", box.south, box.north, box.west, box.east)
    return (trace.filter(cond)
            .select(F.col("label").cast("long").alias("label"), ts.alias("ts"), "lat", "lon")
            .filter(F.col("ts").isNotNull()))
