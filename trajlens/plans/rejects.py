"""What ingestion refuses: each raw row's outcome, the counts and a quarantine table per dataset.

The outcome of a row is ``kept`` or the first reason against it, tested by
the rules of the dataset's ingest job.  One pass over the raw rows writes the
refused ones and counts all of them on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trajlens.functions.geo import in_box
from trajlens.functions.time import parse_wallclock
from trajlens.plans.points import SENSOR_BOX, TRACE_BOX, TRACK_BOX
from trajlens.sources import tracks
from trajlens.sources.checkins import checkin_time
from trajlens.sources.sensor import filter_record_type
from trajlens.sources.tables import Box, read_box, read_table
from trajlens.sources.trace import TRACE_TIME_PATTERN
from trajlens.storage import fresh_path

KEPT = "kept"
PREAMBLE_LINES = 6


def _first(reasons: dict[str, Column]) -> Column:
    """The first reason that holds, else ``kept``; a condition that is null doesn't hold."""
    return F.coalesce(*[F.when(holds, F.lit(reason)) for reason, holds in reasons.items()], F.lit(KEPT))


def _outside(box: Box) -> Column:
    return ~F.coalesce(in_box("lat", "lon", box.south, box.north, box.west, box.east), F.lit(False))


def trace_outcomes(trace: DataFrame, box: Box) -> DataFrame:
    """``outcome`` of every trace row: ``user``, ``time``, ``position``, ``outside`` or ``kept``."""
    return trace.withColumn("outcome", _first({
        "user": F.col("label").isNull(), "time": parse_wallclock(F.col("datetime"), TRACE_TIME_PATTERN).isNull(),
        "position": F.col("lat").isNull() | F.col("lon").isNull(), "outside": _outside(box)}))


def sensor_outcomes(fixes: DataFrame, records: DataFrame, box: Box) -> DataFrame:
    """``outcome`` of every phone reading: ``record`` (no GPS record has its id), ``outside``, ``repeated`` or ``kept``.

    A record's readings inside the box are ranked among themselves; the
    earliest is kept, and of identical readings one.
    """
    known = filter_record_type(records).select("rid", F.lit(True).alias("_known"))
    found = fixes.join(known, "rid", "left").withColumn(
        "outcome", _first({"record": F.col("_known").isNull(), "outside": _outside(box)}))
    # Readings without a record may share an id by the million (a null, say): they are dealt out, not ranked.
    spread = F.when(F.col("outcome") != KEPT, F.xxhash64("unix", "lat", "lon"))
    nth = F.row_number().over(Window.partitionBy("rid", "outcome", spread).orderBy("unix", "lat", "lon"))
    return found.withColumn("_nth", nth).withColumn("outcome", F.when(
        (F.col("outcome") == KEPT) & (F.col("_nth") > 1), "repeated").otherwise(F.col("outcome"))).drop("_known", "_nth")


def checkin_outcomes(checkins: DataFrame) -> DataFrame:
    """``outcome`` of every check-in: ``time``, ``category`` (it has none) or ``kept``."""
    return checkins.withColumn("outcome", _first({"time": checkin_time().isNull(), "category": F.col("category_id").isNull()}))


def track_outcomes(lines: DataFrame, box: Box) -> DataFrame:
    """``outcome`` of every track-file line behind the preamble: ``format`` (no fix line), ``outside`` or ``kept``."""
    raw = ("user_dir", "file_name", "line_no", "line")
    parsed = tracks.parse_fixes(lines, *raw).where(F.col("is_fix") | (F.col("line_no") > PREAMBLE_LINES))
    return parsed.withColumn("outcome", _first({"format": ~F.col("is_fix"), "outside": _outside(box)})).select(*raw, "outcome")


REASONS = ("user", "record", "time", "category", "format", "position", "outside", "repeated")


def quarantine(rows: DataFrame, path: str) -> dict[str, int]:
    """Write the refused rows to ``path``, a folder per outcome, and return the number of rows of each outcome."""
    seen = Observation()
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in (KEPT, *REASONS)]
    rows.observe(seen, *counts).where(F.col("outcome") != KEPT).write.partitionBy("outcome").parquet(path)
    return {outcome: n for outcome, n in seen.get.items() if n}


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and refused per dataset and reason: ``source, outcome, n``; the refused rows are stored."""
    table = lambda name: read_table(spark, data_dir, name)
    box = lambda name: read_box(spark, data_dir, name)
    outcomes = {"trace": trace_outcomes(table("gps_trace"), box(TRACE_BOX)),
                "sensor": sensor_outcomes(table("sensor_fixes"), table("sensor_records"), box(SENSOR_BOX)),
                "checkin": checkin_outcomes(table("checkins")),
                "track": track_outcomes(table("track_lines"), box(TRACK_BOX))}
    found = [(source, outcome, n) for source, rows in outcomes.items()
             for outcome, n in quarantine(rows, fresh_path(spark, "rejects", source)).items()]
    return spark.createDataFrame(found, "source string, outcome string, n long")
