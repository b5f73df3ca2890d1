"""The streamed point table and counts do not depend on batching and survive restarts."""

import os
import tempfile

import pandas as pd

from tests.support import assert_same_rows
from trajlens.sources.tables import Box, read_box, table_path
from trajlens.streaming import trace_stream as ts
from trajlens.operators.trajectories import to_trajectories
from trajlens.plans.points import trace_point_table
from trajlens.storage import complete_runs
from trajlens.streaming import uploads, upsert
from trajlens.sources.tables import read_table
from pyspark.sql import functions as F


def _split_files(spark, data_dir, parts):
    folder = tempfile.mkdtemp(prefix="trace-stream-")
    pdf = pd.read_parquet(table_path(data_dir, "gps_trace"))
    for i in range(parts):
        pdf.iloc[i::parts].to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)
    return folder


def test_stream_batches_and_restart(spark, sf_small):
    box = read_box(spark, sf_small, "riverside")
    src = _split_files(spark, sf_small, 3)
    root = tempfile.mkdtemp(prefix="trace-out-")
    q = ts.stream_points(spark, src, f"{root}/points", f"{root}/ck", box, f"{root}/counts",
                         max_files_per_trigger=1)
    q.awaitTermination()
    first = ts.read_points(spark, f"{root}/points").count()
    # A restart with the same checkpoint and no new files changes nothing.
    q = ts.stream_points(spark, src, f"{root}/points", f"{root}/ck", box, f"{root}/counts")
    q.awaitTermination()
    assert ts.read_points(spark, f"{root}/points").count() == first
    one = tempfile.mkdtemp(prefix="trace-one-")
    q = ts.stream_points(spark, table_path(sf_small, "gps_trace") + "*", f"{one}/points", f"{one}/ck", box,
                         f"{one}/counts")
    q.awaitTermination()
    a = ts.read_points(spark, f"{root}/points")
    b = ts.read_points(spark, f"{one}/points")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    ca = ts.read_week_counts(spark, f"{root}/counts")
    cb = ts.read_week_counts(spark, f"{one}/counts")
    assert ca.exceptAll(cb).isEmpty() and cb.exceptAll(ca).isEmpty()


def test_upsert_is_order_free_and_replay_safe(spark, sf_small):
    fixes = read_table(spark, sf_small, "sensor_fixes")
    records = read_table(spark, sf_small, "sensor_records")
    box = read_box(spark, sf_small, "lakeside")
    t1, t2 = tempfile.mkdtemp(prefix="ups1-"), tempfile.mkdtemp(prefix="ups2-")
    halves = [fixes.filter(F.col("unix") % 2 == p) for p in (0, 1)]
    for h in halves:
        upsert.merge_batch(h, records, box, t1)
    for h in reversed(halves + halves[:1]):
        upsert.merge_batch(h, records, box, t2)
    upsert.compact(spark, t2)
    a, b = upsert.current(spark, t1), upsert.current(spark, t2)
    assert a.count() > 0
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert a.groupBy("rid").count().filter("count > 1").isEmpty()


def test_uploads_in_any_order_give_the_same_trajectories(spark, sf_small, tmp_path):
    store, points = str(tmp_path / "store"), trace_point_table(spark, sf_small)
    part = F.pmod(F.minute("ts"), F.lit(5))
    order = [3, 0, 4, 3, 1, 2, 0]                       # two uploads come twice
    assert [uploads.merge_upload(points.where(part == i), f"part-{i}", store) for i in order] \
        == [True, True, True, False, True, True, False]
    expected = to_trajectories(points, keep_week=True).select("label", "year", "week", "seq", "ts", "lat", "lon")
    same = lambda a, b: a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    before = uploads.stored_trajectories(spark, store)
    assert_same_rows(before.drop("n"), expected.toPandas())
    assert before.agg(F.sum("n")).first()[0] <= points.count()
    uploads.compact(spark, store)
    assert same(uploads.stored_trajectories(spark, store), before)
    assert not uploads.merge_upload(points, "part-2", store)


def test_an_upload_rewrites_only_the_user_weeks_it_touches(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [(1, "2024-01-08 10:00:00", 1.0, 2.0), (1, "2024-01-08 11:00:00", 1.0, 2.0), (1, "2024-01-16 10:00:00", 5.0, 5.0),
            (2, "2024-01-08 10:01:00", 3.0, 3.0), (None, "2024-01-08 10:01:00", 3.0, 3.0), (2, None, 3.0, 3.0)]
    points = spark.createDataFrame(rows, "label long, ts string, lat double, lon double").withColumn("ts", F.expr("cast(ts as timestamp_ntz)"))
    uploads.merge_upload(points, "a", store)
    uploads.merge_upload(points.where("label = 2"), "b", store)     # touches user 2 alone
    uploads.merge_upload(points.where("false"), "empty", store)
    os.makedirs(f"{store}/run-99999999T000000-stopped/rows")        # a merge stopped before its marker
    touched = [spark.read.parquet(f"{run}/rows").select("label").distinct().count() for run in list(complete_runs(spark, store))[:2]]
    assert touched == [2, 1]
    got = uploads.stored_trajectories(spark, store, min_points=1).orderBy("label", "ts").collect()
    assert [(r["label"], r["week"], r["seq"], r["lat"], r["n"]) for r in got] == [
        (1, 2, 0, 1.0, 1), (1, 2, 1, 1.0, 1), (1, 3, 0, 5.0, 1), (2, 2, 0, 3.0, 2)]
    assert {r["label"] for r in uploads.stored_trajectories(spark, store).collect()} == {1}
