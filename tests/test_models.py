"""Generator, linker and stored state on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from trajlens.operators import encoders as enc
from trajlens.operators.realism import largest_share_gap, realism, share_distance
from trajlens.plans import modelling as md
from trajlens.plans import privacy as pv


def test_synthetic_rows_keep_shape_range_and_vocabulary(spark, sf_mid):
    test = md.test_side(spark, sf_mid)
    train = md.train_side(spark, sf_mid)
    fake = pv.synth_generate(spark, sf_mid)
    T = md.sq.fixed_length(train)
    n = {r.tid: r["count"] for r in test.groupBy("tid").count().collect()}
    got = {r.tid: (r["count"], r.mx) for r in fake.groupBy("tid").agg(F.count("*").alias("count"),
                                                                     F.max("seq").alias("mx")).collect()}
    assert set(got) == set(n)
    for tid, (cnt, mx) in got.items():
        assert cnt == min(n[tid], T) and mx == cnt - 1
    s = train.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    for r in fake.collect():
        assert s[0] <= r.lat <= s[1] and s[2] <= r.lon <= s[3]
    seen_hours = {r.hour for r in train.select("hour").distinct().collect()}
    assert {r.hour for r in fake.select("hour").distinct().collect()} <= seen_hours
    again = pv.synth_generate(spark, sf_mid)
    assert fake.exceptAll(again).isEmpty()


def test_linker_beats_chance_and_restores(spark, sf_mid):
    scores = pv.link_predict(spark, sf_mid)
    k = enc.fit_classes(md.train_side(spark, sf_mid)).count()
    for r in scores.collect():
        assert len(r.probability) == k and sum(r.probability) == pytest.approx(1.0, abs=1e-6)
    rep = {r.source: r for r in pv.reidentification_report(spark, sf_mid).collect()}
    assert rep["real"].n == rep["synthetic"].n and rep["real"].unseen == rep["synthetic"].unseen
    for r in rep.values():
        assert 0 <= r.accuracy <= r.top5_accuracy <= 1 and r.loss >= 0
    assert rep["real"].accuracy > 1.0 / k
    assert pv.link_predict(spark, sf_mid).exceptAll(scores).isEmpty()


def test_stored_state_restores_unchanged(spark, sf_mid):
    assert all(r.same for r in pv.model_save_restore(spark, sf_mid).collect())


def test_cell_user_sketches_are_within_tolerance(spark, sf_mid):
    from trajlens.plans import grid, measures
    est = {(r.cell_row, r.cell_col): r.users for r in measures.approx_cell_users(spark, sf_mid).collect()}
    cells = grid.trace_cells(spark, sf_mid)
    exact = {(r.cell_row, r.cell_col): r.u for r in
             cells.groupBy("cell_row", "cell_col").agg(F.count_distinct("label").alias("u")).collect()}
    assert set(est) == set(exact)
    for k, u in exact.items():
        assert est[k] == u if u <= 10 else abs(est[k] - u) <= 0.05 * u


def test_discriminator_reports_both_sides(spark, sf_mid):
    rows = {r.side: r for r in pv.synth_discriminate(spark, sf_mid).collect()}
    assert set(rows) == {"real", "synthetic", "mean"}
    assert rows["mean"].n == rows["real"].n + rows["synthetic"].n
    for r in rows.values():
        assert 0 <= r.accuracy <= 1 and r.log_loss >= 0


def test_every_dataset_gives_typed_points(spark, sf_small):
    from trajlens.plans.points import DATASETS, dataset_points
    for dataset in DATASETS:
        df = dataset_points(spark, sf_small, dataset)
        assert df.columns == ["label", "ts", "lat", "lon"]
        assert df.filter(F.col("label").isNull() | F.col("ts").isNull()).count() == 0
    with pytest.raises(ValueError):
        dataset_points(spark, sf_small, "nowhere")


def test_dataset_report_lists_every_dataset_and_side(spark, sf_small):
    from trajlens.plans.points import DATASETS
    from trajlens.plans.privacy import reidentification_by_dataset
    rows = reidentification_by_dataset(spark, sf_small).collect()
    assert sorted((r.dataset, r.source) for r in rows) == sorted(
        (d, s) for d in DATASETS for s in ("real", "synthetic"))
    for r in rows:
        assert r.n >= 0
        if r.n:
            assert 0 <= r.accuracy <= r.top5_accuracy <= 1


def test_split_is_stored_once_and_reused(spark, sf_mid):
    # A second run with equal parameters reads the same stored files instead
    # of building the split again; other parameters get their own split.
    first = md.split_table(spark, sf_mid)
    again = md.split_table(spark, sf_mid)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    other = md.split_table(spark, sf_mid, test_size=0.25)
    assert not set(other.inputFiles()) & set(first.inputFiles())
    per_user = (first.select("label", "tid", "split").distinct()
                .groupBy("label").pivot("split", ["train", "test"]).count().collect())
    assert per_user and all(r.test >= 1 and r.train >= 1 for r in per_user)


def _steps(spark, rows):
    return spark.createDataFrame(rows, "label long, tid long, lat double, lon double, weekday int, hour int")


def test_regions_know_only_their_own_users(spark, sf_mid):
    rows = {r.region: r for r in pv.link_by_region(spark, sf_mid).collect()}
    assert len(rows) == 6 and any(r.n for r in rows.values())
    for r in rows.values():
        assert (r.accuracy is None) == (r.n == 0) == (r.users == 0)
        if r.n:
            assert 0 <= r.accuracy <= r.top5_accuracy <= 1 and r.loss >= 0
            assert r.users > 5 or r.top5_accuracy == 1


def test_category_report_uses_one_split(spark, sf_mid):
    rows = {r.with_category: r for r in pv.venue_category_leak(spark, sf_mid).collect()}
    assert set(rows) == {False, True}
    assert (rows[True].n, rows[True].users) == (rows[False].n, rows[False].users)


def test_second_split_run_changes_nothing(spark, sf_mid):
    rows = md.split_reuse_check(spark, sf_mid).collect()
    assert rows
    for r in rows:
        n = r.train_tids + r.test_tids
        assert r.changed == 0 and n >= 10 and r.test_tids == min(max(math.floor(n * 0.2 + 0.5), 1), n - 1)


def test_synthetic_checkins_keep_to_training_values(spark, sf_mid):
    fake = pv.synth_checkins(spark, sf_mid)
    split = md.split_table(spark, sf_mid, dataset="checkin", extras=("category",))
    train, test = (split.where(F.col("split") == s) for s in ("train", "test"))
    T = md.sq.fixed_length(train)
    steps = lambda df: {r.tid: r["count"] for r in df.groupBy("tid").count().collect()}
    assert steps(fake) == {tid: min(n, T) for tid, n in steps(test).items()}
    for c in ("weekday", "hour", "category"):
        assert fake.select(c).subtract(train.select(c)).isEmpty()


def test_share_gaps_match_sorted_lists(spark):
    a, b = [0.0, 1.0, 1.0, 2.5, 7.0], [1.0, 1.0, 3.0]
    table = lambda xs: spark.createDataFrame([(x,) for x in xs], "x double")
    upto = lambda xs, x: sum(v <= x for v in xs) / len(xs)
    assert largest_share_gap(table(a), table(b)).first().value == pytest.approx(
        max(abs(upto(a, x) - upto(b, x)) for x in a + b))
    assert share_distance(table(a), table(b)).first().value == pytest.approx(
        sum(abs(a.count(x) / 5 - b.count(x) / 3) for x in set(a + b)) / 2)


def test_a_perfect_copy_has_no_distance(spark, sf_mid):
    real = md.test_side(spark, sf_mid)
    rows = realism(real, real, pv.grid_of(spark, sf_mid, pv.TRACE_BOX)).collect()
    assert len(rows) == 6 and all(r.value == 0 and r.n > 0 for r in rows)
    empty = realism(real.limit(0), real.limit(0), pv.grid_of(spark, sf_mid, pv.TRACE_BOX)).collect()
    assert len(empty) == 6 and all(r.value is None and r.n == 0 for r in empty)


def test_exported_sequences_keep_their_laws(spark, sf_mid):
    rows = md.export_training_sequences(spark, sf_mid).collect()
    split = md.sp.train_valid_test_split(md.split_table(spark, sf_mid, dataset="checkin", extras=("category",)))
    real = {r.tid: r for r in split.groupBy("tid", "label", "split").agg(F.count("*").alias("n"), F.max_by("category", "seq").alias("last")).collect()}
    codes = sorted(r.category for r in split.select("category").distinct().collect())
    days, hours = (split.agg(F.count_distinct(c)).first()[0] for c in ("weekday", "hour"))
    assert {r.tid: (r.label, r.split) for r in rows} == {t: (r.label, r.split) for t, r in real.items()} and rows
    T, width = len(rows[0].steps), 3 + days + hours + len(codes)
    for r in rows:
        assert len(r.steps) == T and {len(v) for v in r.steps} == {width}
        n = min(real[r.tid].n, T)
        assert all(not any(v) for v in r.steps[:T - n])
        assert all(sum(v[2:-1]) == 3 and v[-1] == 1 for v in r.steps[T - n:])
        assert r.steps[-1][2 + days + hours:-1].index(1) == codes.index(real[r.tid].last)
        assert r.split != "train" or all(0 <= x <= 1 for v in r.steps for x in v[:2])
