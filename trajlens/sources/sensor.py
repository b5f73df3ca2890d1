"""The phone sensor log: GPS readings (``sensor_fixes``) and typed records (``sensor_records``).

A reading belongs to the record with the same ``rid``; only records of type
``gps`` carry positions.  Readings are filtered before the join so that the
box and type predicates reach the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajlens.functions.geo import in_box
from trajlens.functions.time import from_epoch_seconds
from trajlens.sources.tables import Box


def filter_record_type(records: DataFrame, kind: str = "gps") -> DataFrame:
    """Records whose type equals ``kind`` exactly."""
    return records.filter(F.col("type") == F.lit(kind))


def fixes_in_box(fixes: DataFrame, box: Box) -> DataFrame:
    """Readings inside the box, all edges inclusive; a null coordinate fails."""
    return fixes.filter(in_box("lat", "lon", box.south, box.north, box.west, box.east))


def join_fix_user(fixes: DataFrame, records: DataFrame) -> DataFrame:
    """Each reading with its record's user: an inner equi-join on ``rid``.

    ``rid`` is unique among records, so the join fans out only where a
    reading repeats; readings without a record drop out.
    """
    rec = records.select("rid", "label", "type")
    fx = fixes.select("rid", "unix", "lat", "lon")
    return fx.join(rec, "rid", "inner").select("rid", "label", "type", "unix", "lat", "lon")


def dedup_fixes(fixes: DataFrame) -> DataFrame:
    """One reading per ``rid``: the one with the smallest ``(unix, lat, lon)``.

    A ``min`` over a struct is a hash aggregate with map-side partial
    aggregation, so the result does not depend on input order and a repeated
    rid never gathers its rows into one task.
    """
    best = F.min(F.struct("unix", "lat", "lon", "alt")).alias("best")
    return (fixes.groupBy("rid").agg(best)
            .select("rid", "best.unix", "best.lat", "best.lon", "best.alt"))


def sanitize(fixes: DataFrame, records: DataFrame) -> DataFrame:
    """GPS readings with their users, no box and no duplicate removal.

    Columns ``UID, DateTime, Latitude, Longitude`` as the grid export expects.
    """
    joined = join_fix_user(fixes, filter_record_type(records))
    return joined.select(F.col("label").alias("UID"),
                         from_epoch_seconds(F.col("unix")).alias("DateTime"),
                         F.col("lat").alias("Latitude"), F.col("lon").alias("Longitude"))


def sensor_points(fixes: DataFrame, records: DataFrame, box: Box | None) -> DataFrame:
    """One point ``rid, label, ts, lat, lon`` per GPS record with a reading inside the box.

    Of several readings of a rid the smallest ``(ts, label, lat, lon)`` wins.
    The aggregate groups by ``rid``, the join key, so it reuses the join's
    partitioning and adds no shuffle.
    """
    fx = fixes if box is None else fixes_in_box(fixes, box)
    joined = join_fix_user(fx, filter_record_type(records))
    cand = joined.select("rid", F.struct(from_epoch_seconds(F.col("unix")).alias("ts"),
                                         "label", "lat", "lon").alias("c"))
    return (cand.groupBy("rid").agg(F.min("c").alias("c"))
            .select("rid", "c.label", "c.ts", "c.lat", "c.lon"))
