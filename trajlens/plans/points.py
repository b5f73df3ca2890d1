"""Ingest jobs: the four raw layouts to typed point tables inside their city boxes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.sources import checkins as ck
from trajlens.sources import sensor, tracks, trace
from trajlens.sources.tables import read_box, read_table
from trajlens.storage import input_version, publish, reuse_or_build

TRACE_BOX = "riverside"
SENSOR_BOX = "lakeside"
TRACK_BOX = "red_plain"


def trace_point_table(spark: SparkSession, data_dir: str, box: str | None = TRACE_BOX) -> DataFrame:
    """Points ``label, ts, lat, lon`` of the GPS trace, inside ``box`` (none when ``None``)."""
    raw = read_table(spark, data_dir, "gps_trace")
    return trace.trace_points(raw, read_box(spark, data_dir, box) if box else None)


def sensor_point_table(spark: SparkSession, data_dir: str, box: str | None = SENSOR_BOX) -> DataFrame:
    """One point ``rid, label, ts, lat, lon`` per GPS record of the phone log."""
    fixes = read_table(spark, data_dir, "sensor_fixes")
    records = read_table(spark, data_dir, "sensor_records")
    return sensor.sensor_points(fixes, records, read_box(spark, data_dir, box) if box else None)


def checkin_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in points ``label, ts, lat, lon, category``; no box."""
    raw = read_table(spark, data_dir, "checkins")
    return ck.checkin_points(raw, ck.category_codes(raw))


def track_point_table(spark: SparkSession, data_dir: str, box: str | None = TRACK_BOX) -> DataFrame:
    """Points of the track-file lines, inside ``box``."""
    lines = read_table(spark, data_dir, "track_lines")
    return tracks.track_points(lines, read_box(spark, data_dir, box) if box else None)


# Datasets a trajectory model can be trained on, and the tables each is read from; all but check-ins inside their own box.
DATASETS = {"trace": ("gps_trace", "city_boxes"), "sensor": ("sensor_fixes", "sensor_records", "city_boxes"),
            "checkin": ("checkins",), "track": ("track_lines", "city_boxes")}


_INGEST = {"trace": (trace_point_table, TRACE_BOX), "sensor": (sensor_point_table, SENSOR_BOX),
           "checkin": (checkin_point_table, None), "track": (track_point_table, TRACK_BOX)}


def refresh_points(spark: SparkSession, data_dir: str, dataset: str) -> tuple[DataFrame, bool]:
    """The stored points of one dataset, and whether its raw rows had to be read for them.

    Points are ingested again when a file of the dataset's own raw tables or
    the edges of its city box have changed.  A run stopped midway leaves no
    points that a later run would read.
    """
    if dataset not in _INGEST:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {', '.join(_INGEST)}")
    read, box = _INGEST[dataset]
    source = input_version(spark, data_dir, [t for t in DATASETS[dataset] if t != "city_boxes"])
    if box:
        source += f"\n{read_box(spark, data_dir, box)}"
    ingested = []

    def build() -> dict[str, DataFrame]:
        ingested.append(dataset)
        return {"points": read(spark, data_dir)}
    return reuse_or_build(spark, f"point_store/{dataset}", {"source": source}, build)["points"], bool(ingested)


def dataset_points(spark: SparkSession, data_dir: str, dataset: str = "trace",
                   extras: Sequence[str] = ()) -> DataFrame:
    """Stored points ``label, ts, lat, lon`` of one dataset, as its ingest job keeps them, and the ``extras`` it has."""
    return refresh_points(spark, data_dir, dataset)[0].select("label", "ts", "lat", "lon", *extras)


def refresh_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored points of all datasets up to date: ``source, ingested, points, users``."""
    found = {name: refresh_points(spark, data_dir, name) for name in _INGEST}
    parts = [df.agg(F.lit(name).alias("source"), F.lit(ingested).alias("ingested"), F.count("*").alias("points"),
                    F.count_distinct("label").alias("users")) for name, (df, ingested) in found.items()]
    return reduce(DataFrame.unionByName, parts)


def ingest_gps_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the GPS trace with its declared schema and store the fixes inside the city box."""
    return publish(trace_point_table(spark, data_dir), "points/trace")


def ingest_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the phone log's readings with their GPS records and store one point per record."""
    return publish(sensor_point_table(spark, data_dir), "points/sensor")


def ingest_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the check-in log, store its category code table and its points."""
    raw = read_table(spark, data_dir, "checkins")
    codes = publish(ck.category_codes(raw), "points/checkin_categories")
    return publish(ck.checkin_points(raw, codes), "points/checkin")


def ingest_track_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the track-file lines and store the fixes inside the city box."""
    return publish(track_point_table(spark, data_dir), "points/track")


def all_source_points(spark: SparkSession, data_dir: str, boxed: bool = True) -> DataFrame:
    """``source, label, ts, lat, lon`` of all four sources; each with its own box when ``boxed``."""
    cols = ["label", "ts", "lat", "lon"]
    parts = [
        ("trace", trace_point_table(spark, data_dir, TRACE_BOX if boxed else None)),
        ("sensor", sensor_point_table(spark, data_dir, SENSOR_BOX if boxed else None)),
        ("checkin", checkin_point_table(spark, data_dir)),
        ("track", track_point_table(spark, data_dir, TRACK_BOX if boxed else None)),
    ]
    out = None
    for name, df in parts:
        tagged = df.select(F.lit(name).alias("source"), *cols)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point table of all four layouts, stored partitioned by source."""
    stored = publish(all_source_points(spark, data_dir), "points/all", partition_by=("source",))
    return stored.select("source", "label", "ts", "lat", "lon")


def sanitize_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phone log's GPS readings with users, no box and no dedup, stored as a headed CSV."""
    from trajlens.sources.sinks import write_csv
    fixes = read_table(spark, data_dir, "sensor_fixes")
    records = read_table(spark, data_dir, "sensor_records")
    out = sensor.sanitize(fixes, records)
    path = write_csv(out, "exports/sanitized_sensor_log")
    return (spark.read.option("header", True).schema(out.schema).csv(path))
