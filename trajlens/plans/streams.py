"""Streaming jobs over the GPS trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trajlens.plans.points import TRACE_BOX
from trajlens.sources.tables import read_box, table_path
from trajlens.storage import fresh_path
from trajlens.streaming import trace_stream as ts


def run_trace_stream(spark: SparkSession, source: str, box, with_counts: bool,
                     max_files_per_trigger: int | None = None) -> tuple[str, str | None]:
    """Run the trace stream over everything available now; returns the table and counts paths."""
    root = fresh_path(spark, "stream/trace")
    counts = f"{root}/counts" if with_counts else None
    q = ts.stream_points(spark, source, f"{root}/points", f"{root}/checkpoint", box, counts,
                         max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return f"{root}/points", counts


def _trace_files(data_dir: str) -> str:
    # A glob over the table's files: the stream source lists folders or globs, not single files.
    return table_path(data_dir, "gps_trace") + "*"


def stream_trace_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trace as a stream into a deduplicated point table."""
    path, _ = run_trace_stream(spark, _trace_files(data_dir), read_box(spark, data_dir, TRACE_BOX),
                               with_counts=False)
    return ts.read_points(spark, path)


def stream_user_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of distinct fixes and active buckets per user and week from the trace stream."""
    _, counts = run_trace_stream(spark, _trace_files(data_dir),
                                 read_box(spark, data_dir, TRACE_BOX), with_counts=True)
    return ts.read_week_counts(spark, counts)
