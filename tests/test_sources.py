"""Raw layouts written as files and read back give the same points as the stored tables."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trajlens.plans import rejects
from trajlens.plans.points import (dataset_points, refresh_points, sensor_point_table, track_point_table,
                                   trace_point_table)
from trajlens.sources import layout, sensor
from trajlens.sources.schemas import SENSOR_FIXES, SENSOR_RECORDS
from trajlens.sources.tables import (Box, SchemaMismatch, read_box, read_layout, read_table, table_path,
                                     validate_schema)
from trajlens.sources.tracks import read_track_tree, track_points


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_sensor_log_from_tab_separated_files(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="sensor-tsv-")
    for name in ("sensor_fixes", "sensor_records"):
        read_table(spark, sf_small, name).write.option("sep", "\t").csv(os.path.join(folder, name))
    fixes = read_layout(spark, os.path.join(folder, "sensor_fixes"), SENSOR_FIXES, fmt="tsv")
    records = read_layout(spark, os.path.join(folder, "sensor_records"), SENSOR_RECORDS, fmt="tsv")
    got = sensor.sensor_points(fixes, records, read_box(spark, sf_small, "lakeside"))
    _same(got, sensor_point_table(spark, sf_small))


def test_track_tree_from_plt_files(spark, sf_small):
    root = tempfile.mkdtemp(prefix="tracks-")
    lines = pd.read_parquet(table_path(sf_small, "track_lines")).sort_values(["user_dir", "file_name", "line_no"])
    for (user, name), part in lines.groupby(["user_dir", "file_name"]):
        folder = os.path.join(root, user, "Trajectory")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in part["line"]))
    parsed = read_track_tree(spark, root)
    assert parsed.select("user_dir").distinct().count() == lines["user_dir"].nunique()
    got = track_points(parsed, read_box(spark, sf_small, "red_plain"))
    _same(got, track_point_table(spark, sf_small))


def test_user_month_layout_round_trip(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="layout-"), "points")
    pts = trace_point_table(spark, sf_small)
    layout.write_user_month(pts, path)
    back = layout.read_user_month(spark, path)
    assert back.filter(F.col("month") != F.date_format("ts", "yyyy_MM")).isEmpty()
    _same(back.drop("month"), pts.select("label", "ts", "lat", "lon"))


def test_schema_validation_rejects_missing_and_wrong_columns(spark):
    bad = spark.createDataFrame([(1, "x")], "rid long, unix string").schema
    with pytest.raises(SchemaMismatch):
        validate_schema(bad, SENSOR_FIXES, "fixes")


def test_points_are_ingested_again_only_for_changed_input(spark, sf_small, tmp_path):
    for table in ("gps_trace", "track_lines", "city_boxes"):
        read_table(spark, sf_small, table).write.parquet(f"{tmp_path}/{table}.parquet")
    refresh = lambda: [refresh_points(spark, str(tmp_path), d)[1] for d in ("trace", "track")]
    assert refresh() == [True, True] and refresh() == [False, False]
    raw = trace_point_table(spark, str(tmp_path))
    stored = dataset_points(spark, str(tmp_path))
    assert raw.exceptAll(stored).count() == 0 and stored.count() == raw.count()
    assert all("point_store" in f for f in stored.inputFiles())
    # A wider box of the trace's city leaves the track files' points as they are.
    boxes = read_table(spark, sf_small, "city_boxes")
    wider = boxes.withColumn("north", F.col("north") + (F.col("name") == "riverside").cast("double"))
    wider.write.mode("overwrite").parquet(f"{tmp_path}/city_boxes.parquet")
    assert refresh() == [True, False]


def test_one_plan_reads_new_and_reused_points_once(spark, tmp_path):
    rows = [(1, "2024-01-08 10:00:00", 0.5, 0.5), (1, "2024-01-08 10:00:00", 0.5, 0.5), (2, "2024-01-08 10:00:00", 0.5, 0.5)]
    spark.createDataFrame(rows, "label long, datetime string, lon double, lat double").write.parquet(f"{tmp_path}/gps_trace.parquet")
    spark.createDataFrame([("riverside", 0.0, 1.0, 0.0, 1.0)], "name string, south double, north double, west double, east double").write.parquet(
        f"{tmp_path}/city_boxes.parquet")
    new, reused = [refresh_points(spark, str(tmp_path), "trace")[0] for _ in range(2)]
    users = lambda df: df.agg(F.count("*"), F.count_distinct("label"))
    both = users(new).union(users(reused))
    assert [tuple(r) for r in both.collect()] == [(3, 2)] * 2
    assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString()


def test_refused_rows_are_stored_with_their_reason(spark, tmp_path):
    # Readings made up for the test: one without a record, one outside, three of one record with two identical.
    fixes = spark.createDataFrame([(1, 5, 0.5, 0.5), (1, 5, 0.5, 0.5), (1, 7, 0.5, 0.5), (2, 5, 3.0, 0.5), (3, 5, 0.5, 0.5)],
                                  "rid long, unix long, lat double, lon double")
    records = spark.createDataFrame([(1, "gps"), (2, "gps"), (3, "wlan")], "rid long, type string")
    rows = rejects.sensor_outcomes(fixes, records, Box("square", 0, 1, 0, 1))
    path = f"{tmp_path}/refused"
    assert rejects.quarantine(rows, path) == {"kept": 1, "record": 1, "outside": 1, "repeated": 2}
    assert sorted((r.outcome, r.rid, r.unix) for r in spark.read.parquet(path).collect()) == [
        ("outside", 2, 5), ("record", 3, 5), ("repeated", 1, 5), ("repeated", 1, 7)]
    assert rejects.quarantine(rows.where("rid > 9"), f"{tmp_path}/none") == {}
