"""Merging batches of phone-log readings into a point table keyed by record id.

The table is log-structured: each merge appends the batch's candidate points
(one per rid, by the ingest rules), and the table's current rows are, per
rid, the smallest ``(ts, label, lat, lon)`` over all appended candidates.
Taking a minimum is order-free and idempotent, so batches may arrive in any
order and a replayed batch leaves the table unchanged.  ``compact`` rewrites
the current rows as a new base so reads stay cheap.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.sources.sensor import sensor_points
from trajlens.sources.tables import Box
from trajlens.storage import list_children, path_exists, read_marker, write_marker



def _candidate():
    return F.struct("ts", "label", "lat", "lon")


def merge_batch(fixes: DataFrame, records: DataFrame, box: Box | None, table_path: str) -> str:
    """Append one batch of readings as candidates; returns the folder written."""
    cand = sensor_points(fixes, records, box)
    part = os.path.join(table_path, "log", f"batch-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    cand.write.mode("errorifexists").parquet(part)
    return part


def _compactions(spark: SparkSession, table_path: str) -> list[str]:
    return [f for f in list_children(spark, os.path.join(table_path, "compact"))
            if path_exists(spark, f + "/_COMPLETE")]


def current(spark: SparkSession, table_path: str) -> DataFrame:
    """Current rows ``rid, label, ts, lat, lon``: per rid the smallest candidate so far.

    Reads the latest complete compaction and every batch it does not cover.
    """
    batches = [f for f in list_children(spark, os.path.join(table_path, "log"))
               if path_exists(spark, f + "/_SUCCESS")]
    folders = batches
    done = _compactions(spark, table_path)
    if done:
        latest = done[-1]
        covered = set(json.loads(read_marker(spark, latest + "/_COMPLETE")))
        folders = [latest + "/data"] + [b for b in batches if os.path.basename(b) not in covered]
    if not folders:
        return spark.createDataFrame([], "rid bigint, label bigint, ts timestamp_ntz, lat double, lon double")
    cands = spark.read.parquet(*folders)
    return (cands.groupBy("rid").agg(F.min(_candidate()).alias("c"))
            .select("rid", "c.label", "c.ts", "c.lat", "c.lon"))


def compact(spark: SparkSession, table_path: str) -> str:
    """Write the current rows as a compaction that later reads start from."""
    covered = [os.path.basename(b) for b in list_children(spark, os.path.join(table_path, "log"))
               if path_exists(spark, b + "/_SUCCESS")]
    name = f"compact-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    out = os.path.join(table_path, "compact", name)
    current(spark, table_path).write.mode("errorifexists").parquet(out + "/data")
    write_marker(spark, out + "/_COMPLETE", json.dumps(covered))
    return out
