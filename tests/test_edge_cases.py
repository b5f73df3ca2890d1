"""Decisions on edge cases, each on small rows made up for the test."""

import os
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trajlens.functions.geo import geohash_bits, geohash_decode_bits, geohash_text, haversine_miles, rounded_miles
from trajlens.functions.geo import haversine_km
from trajlens.operators import encoders as enc
from trajlens.operators import grid as g
from trajlens.operators import sequences as sq
from trajlens.operators import splits as sp
from trajlens.operators.bbox import filter_bbox, join_regions
from trajlens.operators.ranking import dense_rank
from trajlens.operators.trajectories import resample_points, to_trajectories
from trajlens.sources.sensor import sensor_points
from trajlens.sources.tables import Box
from trajlens.sources.tracks import clean_whitespace, track_points

POINTS = "label long, ts timestamp_ntz, lat double, lon double"


def ts(text):
    return datetime.fromisoformat(text)


def test_clean_whitespace_trims_and_collapses_unicode_space(spark):
    lines = spark.createDataFrame([("  a \t b  ",), ("x  y\r",), ("plain",)], "line string")
    out = [r.line for r in clean_whitespace(lines).collect()]
    assert out == ["a b", "x y", "plain"]
    again = [r.line for r in clean_whitespace(clean_whitespace(lines)).collect()]
    assert again == out


def test_box_keeps_edges_and_drops_null(spark):
    box = Box("b", 1.0, 2.0, 3.0, 4.0)
    rows = [(1.0, 3.5), (2.0, 3.5), (1.5, 3.0), (1.5, 4.0), (None, 3.5), (2.0001, 3.5)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert filter_bbox(df, box).count() == 4


def test_box_across_the_180th_meridian(spark):
    box = Box("w", -1.0, 1.0, 170.0, -170.0)
    df = spark.createDataFrame([(0.0, 175.0), (0.0, -175.0), (0.0, 0.0)], "lat double, lon double")
    assert sorted(r.lon for r in filter_bbox(df, box).collect()) == [-175.0, 175.0]


def test_region_join_lists_every_containing_box(spark):
    boxes = spark.createDataFrame([("big", 0.0, 10.0, 0.0, 10.0), ("core", 4.0, 6.0, 4.0, 6.0),
                                   ("wrap", -1.0, 1.0, 170.0, -170.0)],
                                  "name string, south double, north double, west double, east double")
    pts = spark.createDataFrame([(5.0, 5.0), (1.0, 1.0), (0.5, 179.0), (20.0, 20.0)], "lat double, lon double")
    got = sorted((r.lat, r.region) for r in join_regions(pts, boxes).collect())
    assert got == [(0.5, "wrap"), (1.0, "big"), (5.0, "big"), (5.0, "core")]


def test_two_points_in_one_bucket_make_no_trajectory(spark):
    pts = spark.createDataFrame([(1, ts("2024-01-01 08:01:00"), 1.0, 1.0),
                                 (1, ts("2024-01-01 08:02:00"), 1.0, 1.0)], POINTS)
    assert to_trajectories(pts, "10min", 2, stage=False).count() == 0


def test_resample_means_and_hour_cuts(spark):
    pts = spark.createDataFrame([(1, ts("2024-01-01 08:01:00"), 46.50, 6.60),
                                 (1, ts("2024-01-01 08:09:00"), 46.52, 6.62),
                                 (1, ts("2024-01-01 08:10:00"), 46.54, 6.64)], POINTS)
    rows = sorted((r.ts, round(r.lat, 9), round(r.lon, 9), r.n) for r in resample_points(pts, "10min").collect())
    assert rows == [(ts("2024-01-01 08:00:00"), 46.51, 6.61, 2), (ts("2024-01-01 08:10:00"), 46.54, 6.64, 1)]
    two = spark.createDataFrame([(1, ts("2024-01-01 08:30:00"), 1.0, 1.0),
                                 (1, ts("2024-01-01 09:30:00"), 1.0, 1.0)], POINTS)
    assert resample_points(two, "2 hours").count() == 2


def test_resample_45_minutes_is_cut_at_the_hour(spark):
    pts = spark.createDataFrame([(1, ts("2024-01-01 10:35:00"), 1.0, 1.0),
                                 (1, ts("2024-01-01 11:05:00"), 3.0, 3.0)], POINTS)
    got = sorted(r.ts for r in resample_points(pts, "45 minutes").collect())
    assert got == [ts("2024-01-01 10:30:00"), ts("2024-01-01 11:00:00")]


@pytest.mark.parametrize("iso_year,expected", [(False, [0, 0, 1]), (True, [0, 1, 1])])
def test_calendar_year_with_iso_week(spark, iso_year, expected):
    pts = spark.createDataFrame([(1, ts("2024-01-01 08:00:00"), 1.0, 1.0),
                                 (1, ts("2024-12-30 08:00:00"), 1.0, 1.0),
                                 (1, ts("2025-01-01 08:00:00"), 1.0, 1.0)], POINTS)
    got = [r.tid for r in to_trajectories(pts, "10min", 1, iso_year=iso_year, stage=False).orderBy("ts").collect()]
    assert got == expected


def test_tids_are_dense_in_key_order(spark):
    rows = [(lab, ts(f"2024-01-{d:02d} 08:0{m}:00"), 1.0, 1.0)
            for lab in (30, 4, 17) for d in (1, 8, 22) for m in (0, 5)]
    traj = to_trajectories(spark.createDataFrame(rows, POINTS), "1min", 2, stage=False)
    keys = sorted({(r.label, r.ts.isocalendar()[1], r.tid) for r in traj.collect()})
    assert [k[2] for k in keys] == list(range(9))


def test_sensor_dedup_keeps_the_earliest_reading(spark):
    fixes = spark.createDataFrame([(1, 1704096300, 6.1, 46.1), (1, 1704096000, 6.2, 46.2), (2, 1704096000, 6.2, 46.2)],
                                  "rid long, unix long, lon double, lat double")
    recs = spark.createDataFrame([(1, 7, "gps"), (2, 8, "wlan")], "rid long, label long, type string")
    got = sensor_points(fixes, recs, None).collect()
    assert len(got) == 1 and got[0].ts == ts("2024-01-01 08:00:00") and got[0].lat == 46.2


def test_track_lines_keep_seven_field_fixes_only(spark):
    lines = spark.createDataFrame([
        ("000007", "Geolife Trajectory"),
        ("000007", "0,2,255,My Track,0,0,2,8421376"),
        ("000007", "39.9,116.3,0,492,39744.12,2008-10-23,02:53:04\r"),
        ("000007", "39.9,116.3,0,492,39744.12,2008-10-23"),
        ("000012", " 40.0,116.4,0,492,39744.12,2008-10-23,02:53:09 ")], "user_dir string, line string")
    got = sorted((r.label, r.ts) for r in track_points(lines).collect())
    assert got == [(7, ts("2008-10-23 02:53:04")), (12, ts("2008-10-23 02:53:09"))]


def test_length_quantile_half_even_and_clamp(spark):
    def lengths(n):
        rows = [(t, s) for t in range(n) for s in range(t + 1)]
        return spark.createDataFrame(rows, "tid long, seq int")
    r = sq.length_quantile(lengths(30)).first()
    assert (r.n, r.i, r.T, r.longest) == (30, 28, 29, 30)
    assert sq.length_quantile(lengths(10)).first().T == 10


def test_haversine_rounds_km_before_miles(spark):
    row = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("km"),
                                haversine_miles(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("mi")).first()
    assert round(row.km, 2) == 111.19
    assert math.isclose(row.mi, 69.0901303, rel_tol=1e-12)
    assert spark.range(1).select(rounded_miles(F.lit(1.015)).alias("m")).first().m == pytest.approx(1.01 * 0.62137)


def test_grid_sizes_of_known_boxes(spark):
    boxes = spark.createDataFrame([
        ("lausanne", 46.5043006, 46.6025773, 6.5838681, 6.7208137),
        ("lyon", 45.7073666, 45.8082628, 4.7718134, 4.8983774),
        ("beijing", 39.4416113, 41.0595584, 115.4172086, 117.5079852),
        ("beijing_core", 39.7350200, 40.1073889, 116.1644800, 116.6597843)],
        "name string, south double, north double, west double, east double")
    got = {r.name: (r.n_rows, r.n_cols) for r in g.grid_spec(boxes).collect()}
    assert got == {"lausanne": (38, 38), "lyon": (38, 38), "beijing": (585, 601), "beijing_core": (145, 140)}


def test_grid_rounds_half_even_and_drops_off_grid(spark):
    grid = g.Grid("t", 10.0, 20.0, 5, 5, 0.5, 0.5)
    offsets = [-0.4, 0.5, 1.5, 2.5, -0.6]
    pts = spark.createDataFrame([(10.0 - o * 0.5, 20.0) for o in offsets], "lat double, lon double")
    got = [r.cell_row for r in g.grid_assign(pts, grid).orderBy(F.desc("lat")).collect()]
    assert got == [0, 0, 2, 2]


def test_frequency_log_and_logit(spark):
    freq = spark.createDataFrame([(0, i, n, 4) for i, n in enumerate([0, 1, 2, 4])],
                                 "cell_row int, cell_col int, n long, max_n long")
    ps = [r.p for r in g.frequency_log(freq).orderBy("cell_col").collect()]
    assert ps == pytest.approx([0.0, 0.0, 0.5, 1.0])
    logit = g.frequency_logit(spark.createDataFrame([(0, 0, 0.0), (0, 1, 1.0)], "cell_row int, cell_col int, p double"))
    vs = [r.v for r in logit.orderBy("cell_col").collect()]
    assert vs == pytest.approx([-16.1181, 0.6931], abs=1e-4)


def test_ordinal_codes_follow_numeric_order_and_unseen_fails(spark):
    train = spark.createDataFrame([(10,), (2,), (1,)], "hour int")
    vocab = enc.fit_vocabulary(train, ["hour"])
    coded = enc.encode_ordinal(train, vocab, ["hour"]).orderBy(F.desc("hour"))
    assert [r.hour_code for r in coded.collect()] == [2, 1, 0]
    with pytest.raises(Exception):
        enc.encode_ordinal(spark.createDataFrame([(3,)], "hour int"), vocab, ["hour"]).collect()


def test_argmax_first_wins_a_tie(spark):
    row = spark.range(1).select(enc.argmax_code(F.array(F.lit(0.4), F.lit(0.4), F.lit(0.2))).alias("c")).first()
    assert row.c == 0


def test_normalizer_has_no_clipping(spark):
    scaler = enc.fit_scaler(spark.createDataFrame([(0.0, 1.0), (5.0, 1.0), (20.0, 1.0)], "lat double, lon double"))
    data = spark.createDataFrame([(0.0, 1.0), (5.0, 1.0), (20.0, 1.0), (30.0, 1.0)], "lat double, lon double")
    out = enc.normalize(data, scaler).orderBy("lat").collect()
    assert [r.lat_n for r in out] == pytest.approx([-1, -0.5, 1, 2])
    assert [r.lon_n for r in out] == [-1.0] * 4
    back = enc.denormalize(enc.normalize(data, scaler).select("lat_n", "lon_n"), scaler).orderBy("lat").collect()
    assert [r.lat for r in back] == pytest.approx([0, 5, 20, 30])


def test_geohash_examples(spark):
    pts = spark.createDataFrame([(57.64911, 10.40744), (0.0, 0.0), (90.0, 180.0)], "lat double, lon double")
    bits = geohash_bits(F.col("lat"), F.col("lon"), 8)
    out = pts.select(geohash_text(bits).alias("h"), F.array(*bits).alias("b")).collect()
    assert [r.h for r in out] == ["u4pruydq", "7zzzzzzz", "zzzzzzzz"]
    lat, lon = geohash_decode_bits(F.lit(out[0].b).cast("array<int>"), 8)
    back = spark.range(1).select(lat.alias("lat"), lon.alias("lon")).first()
    assert back.lat == pytest.approx(57.649126, abs=1e-6) and back.lon == pytest.approx(10.407314, abs=1e-6)


def test_pad_pre_keeps_last_steps_and_masks_by_position(spark):
    seqs = spark.createDataFrame([(1, 7, [(0, 1.0), (1, 2.0)]), (2, 7, [(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0)]),
                                  (3, 7, [(0, 0.0)])],
                                 "tid long, label long, steps array<struct<seq:int,lat:double>>")
    out = {r.tid: r for r in sq.pad_sequences(seqs, 3, fields=("lat",)).collect()}
    assert out[1].lat == [0.0, 1.0, 2.0] and out[1].mask == [0, 1, 1]
    assert out[2].lat == [2.0, 3.0, 4.0] and out[2].mask == [1, 1, 1]
    assert out[3].mask == [0, 0, 1]


def test_stratified_split_counts(spark):
    rows = [(1, t, 0) for t in range(2)] + [(2, t, 0) for t in range(2, 12)]
    traj = spark.createDataFrame(rows, "label long, tid long, seq int")
    split = sp.stratified_split(traj).collect()
    assert {r.label for r in split} == {2}
    sides = [r.split for r in split]
    assert sides.count("train") == 8 and sides.count("test") == 2


def test_random_holdout_is_exact(spark):
    traj = spark.createDataFrame([(t % 5, t) for t in range(37)], "label long, tid long")
    out = sp.random_holdout(traj).collect()
    assert len(out) == 37 and sum(r.holdout for r in out) == math.ceil(37 / 8)


def test_dense_rank_matches_sorted_order(spark):
    keys = spark.createDataFrame([(k % 13, k) for k in range(500)], "a long, b long").distinct()
    got = {(r.a, r.b): r.rank for r in dense_rank(keys, ["a", "b"], "rank", num_partitions=7).collect()}
    expected = {k: i for i, k in enumerate(sorted(got))}
    assert got == expected


def test_dense_rank_holds_without_exchange_reuse(spark):
    keys = spark.range(2000).select((F.col("id") * 7919 % 2003).alias("k")).distinct()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.k: r.rank for r in dense_rank(keys, ["k"], "rank", num_partitions=9).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {k: i for i, k in enumerate(sorted(got))}


def test_empty_split_is_stored_and_read_back(spark, sf_small):
    # The smallest tables have no user with ten trajectories, so both sides
    # of the split are empty; the stored split must still read back typed.
    from trajlens.plans.modelling import split_trajectories
    first = split_trajectories(spark, sf_small)
    again = split_trajectories(spark, sf_small)
    assert first.count() == 0 and again.count() == 0
    assert first.schema == again.schema
    assert "split" in first.columns


def test_date_and_time_texts_do_not_depend_on_the_session_zone(spark):
    from trajlens.functions.time import date_text, time_text
    row = spark.sql("select timestamp_ntz'2024-03-31 02:30:00' as ts")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")        # 02:30 does not exist there on that day
    try:
        assert tuple(row.select(date_text(row.ts), time_text(row.ts)).first()) == ("2024-03-31", "02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_labels_without_classes_are_empty_arrays(spark):
    from pyspark.sql import functions as F
    from trajlens.operators.encoders import one_hot
    assert spark.range(1).select(one_hot(F.lit(None).cast("int"), 0).alias("t")).first()["t"] == []


def test_delimited_text_keeps_blanks(spark, tmp_path):
    from trajlens.sources.delimited import scan_delimited, write_delimited
    rows = spark.createDataFrame([(" a ", 1), ("b ", 2)], "t string, n long")
    write_delimited(rows, str(tmp_path / "x"))
    assert sorted(map(tuple, scan_delimited(spark, str(tmp_path / "x"), ["t", "n"], ["string", "long"]).collect())) \
        == [(" a ", 1), ("b ", 2)]


def test_only_a_changed_table_has_another_version(spark, tmp_path):
    from trajlens.storage import input_version
    for name in ("a", "b"):
        spark.range(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    version = lambda *tables: input_version(spark, str(tmp_path), tables)
    before = version("a"), version("b"), version("a", "b")
    spark.range(5).write.mode("append").parquet(str(tmp_path / "b.parquet"))
    assert [version("a") == before[0], version("b") == before[1], version("b", "a") == before[2]] == [True, False, False]
