"""Synthesis and re-identification jobs.

The generator and the linker are fitted on the train side of the stored
split.  Each is stored under a model path that spells its parameters, and
the predict / evaluate jobs restore it from there.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.operators import encoders as enc
from trajlens.operators import linking as lk
from trajlens.operators import sequences as sq
from trajlens.operators import splits as sp
from trajlens.operators import synthesis as sy
from trajlens.operators.persistence import has_model, load_model, save_model
from trajlens.operators.realism import realism
from trajlens.operators.trajectories import to_trajectories
from trajlens.plans.grid import grid_of
from trajlens.plans.measures import region_points
from trajlens.plans.modelling import SPLIT_MIN_POINTS, split_table, test_side, train_side, trajectories
from trajlens.plans.points import DATASETS, TRACE_BOX
from trajlens.sources.sinks import write_csv
from trajlens.sources.tables import read_table
from trajlens.storage import (input_version, list_entries, param_key, publish, reuse_or_build, stage,
                              work_dir)

SEED = 11


def _model_path(spark: SparkSession, kind: str, data_dir: str, dataset: str, **params) -> str:
    source = input_version(spark, data_dir, DATASETS[dataset])
    return os.path.join(work_dir(spark), "trajlens", "models", kind, param_key(dict(source=source, dataset=dataset, **params)))


def fit_generator_state(train: DataFrame, extras: Sequence[str] = ()) -> dict[str, DataFrame | int]:
    scaler = enc.fit_scaler(train)
    return {"scaler": scaler, "vocabulary": enc.fit_vocabulary(train, (*enc.CATEGORICALS, *extras)),
            "generator": sy.fit_generator(enc.normalize(train, scaler), extras), "T": sq.fixed_length(train)}


def synth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator's conditional frequency table fitted on the training trajectories."""
    return fit_generator_state(train_side(spark, data_dir))["generator"]


def _generate(test: DataFrame, state: dict, seed: int = SEED, extras: Sequence[str] = ()) -> DataFrame:
    normed = enc.normalize(test, state["scaler"])
    fake = sy.generate(normed, state["generator"], int(state["T"]), seed, extras=extras)
    return enc.clip(enc.denormalize(fake, state["scaler"]), state["scaler"]).select(
        "label", "tid", "seq", "lat", "lon", "weekday", "hour", *extras)


def synth_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic trajectory per test trajectory from a freshly fitted generator."""
    return _generate(test_side(spark, data_dir), fit_generator_state(train_side(spark, data_dir)))


def stored_generator(spark: SparkSession, data_dir: str, dataset: str = "trace", resolution: str = "10min",
                     extras: Sequence[str] = ()) -> str:
    """Path of the stored generator of one dataset, fitting and storing it on first use."""
    path = _model_path(spark, "generator", data_dir, dataset, resolution=resolution, seed=SEED,
                       extras="+".join(extras))
    if not has_model(spark, path):
        split = split_table(spark, data_dir, dataset=dataset, resolution=resolution, extras=extras)
        st = fit_generator_state(split.filter(F.col("split") == "train"), extras)
        save_model(path, {"scaler": st["scaler"], "vocabulary": st["vocabulary"], "generator": st["generator"]},
                   params={"T": st["T"], "seed": SEED})
    return path


def synth_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the generator and store it with its encoders, scaler and sequence length."""
    tables, params = load_model(spark, stored_generator(spark, data_dir))
    return tables["generator"].withColumn("T", F.lit(int(params["T"])))


def synth_predict(spark: SparkSession, data_dir: str, dataset: str = "trace", resolution: str = "10min",
                  extras: Sequence[str] = ()) -> DataFrame:
    """Restore the stored generator and write one synthetic trajectory per test trajectory as CSV."""
    tables, params = load_model(spark, stored_generator(spark, data_dir, dataset, resolution, extras))
    split = split_table(spark, data_dir, dataset=dataset, resolution=resolution, extras=extras)
    fake = _generate(split.filter(F.col("split") == "test"), dict(tables, T=int(params["T"])), int(params["seed"]), extras)
    path = write_csv(fake, "exports/synthetic")
    return spark.read.option("header", True).schema(fake.schema).csv(path)


def synth_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic check-in trajectory, venue categories included, per test trajectory."""
    return synth_predict(spark, data_dir, "checkin", extras=("category",))


def synth_discriminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a classifier tells the test trajectories from their synthetic copies."""
    real = test_side(spark, data_dir)
    state = fit_generator_state(train_side(spark, data_dir))
    # Every drawn feature reads the generator's table several times.
    state |= {name: stage(state[name], f"discriminator_{name}") for name in ("scaler", "generator")}
    return sy.discriminate(real, _generate(real, state))


def fit_on_split(split: DataFrame, extras: Sequence[str] = ()) -> lk.Linker:
    """A linker for the users of the split's train side, its settings chosen on part of that side."""
    parts = sp.train_valid_test_split(split)
    side = lambda name: parts.filter(F.col("split") == name).drop("split")
    classes = stage(enc.fit_classes(split.filter(F.col("split") == "train")), "linker_classes")
    return lk.fit_linker(side("train"), side("valid"), classes, extras)


def link_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linker over a small grid of settings; report each validation loss and the choice."""
    return fit_on_split(split_table(spark, data_dir)).trials


def stored_linker(spark: SparkSession, data_dir: str, dataset: str = "trace", resolution: str = "10min") -> lk.Linker:
    """The linker of one dataset, fitted and stored on first use and restored after that."""
    params = dict(source=input_version(spark, data_dir, DATASETS[dataset]), dataset=dataset, resolution=resolution)
    split = lambda: split_table(spark, data_dir, dataset=dataset, resolution=resolution)
    return lk.Linker(**reuse_or_build(spark, "models/linker", params, lambda: fit_on_split(split()).tables()))


def link_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linker, keep the best settings on validation and store it with its classes."""
    return stored_linker(spark, data_dir).trials


def link_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """A probability for each known user for every test trajectory, from the stored linker."""
    return lk.predict_scores(stored_linker(spark, data_dir), test_side(spark, data_dir))


def link_evaluate_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored linker on the test trajectories."""
    return lk.evaluate(stored_linker(spark, data_dir), test_side(spark, data_dir))


def score_files(spark: SparkSession, folder: str, model: lk.Linker) -> DataFrame:
    """Score every trajectory file of a folder with one linker, one row per file.

    Files are headed CSVs with at least ``label, tid, lat, lon, weekday,
    hour``, each a single file or a folder of parts.  A file without rows has
    ``n`` 0 and null measures.
    """
    scores = None
    for path in list_entries(spark, folder):
        name = os.path.splitext(os.path.basename(path))[0]
        table = spark.read.option("header", True).csv(path)
        typed = "label bigint, tid bigint, lat double, lon double, weekday int, hour int"
        rows = table.select(*[F.col(c).cast(t).alias(c) for c, t in (f.split() for f in typed.split(", "))])
        part = lk.evaluate(model, rows).select(F.lit(name).alias("file"), "*")
        scores = part if scores is None else scores.unionByName(part)
    if scores is None:
        raise FileNotFoundError(f"no trajectory files in {folder}")
    return scores


def reidentification_report(spark: SparkSession, data_dir: str, dataset: str = "trace",
                            resolution: str = "10min") -> DataFrame:
    """Linking accuracy on real test trajectories against their synthetic copies."""
    model = stored_linker(spark, data_dir, dataset, resolution)
    real = test_side(spark, data_dir, dataset, resolution)
    fake = synth_predict(spark, data_dir, dataset, resolution)
    measured = lambda source, traj: lk.evaluate(model, traj).select(F.lit(source).alias("source"), "*")
    return measured("real", real).unionByName(measured("synthetic", fake))


_NO_SCORES = "0L AS n, 0L AS unseen, double(null) AS loss, double(null) AS accuracy, double(null) AS top5_accuracy"


def _report_or_zeros(spark: SparkSession, data_dir: str, dataset: str = "trace", resolution: str = "10min") -> DataFrame:
    """The re-identification report, with zero counts and null scores where no user can be trained on."""
    if train_side(spark, data_dir, dataset, resolution).isEmpty():
        return spark.sql(f"SELECT source, {_NO_SCORES} FROM VALUES ('real'), ('synthetic') AS t(source)")
    return reidentification_report(spark, data_dir, dataset, resolution)


def reidentification_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The re-identification report for every dataset, each with its own split, generator and linker.

    One linker per dataset keeps each model's class count to that dataset's
    users.  A dataset whose split has no training trajectories (no user with
    enough of them) is reported with a zero trajectory count and null scores.
    """
    parts = [_report_or_zeros(spark, data_dir, d).select(F.lit(d).alias("dataset"), "*") for d in DATASETS]
    return reduce(DataFrame.unionByName, parts)


def reidentification_by_resolution(spark: SparkSession, data_dir: str, minutes: Sequence[int] = (10, 30, 60)) -> DataFrame:
    """The re-identification report per time resolution, each with its own split, generator and linker."""
    def report(m: int) -> DataFrame:
        users = train_side(spark, data_dir, resolution=f"{m}min").agg(F.count_distinct("label")).scalar()
        return _report_or_zeros(spark, data_dir, resolution=f"{m}min").select(
            F.lit(m).alias("minutes"), "source", users.alias("users"), "n", "loss", "accuracy", "top5_accuracy")
    return reduce(DataFrame.unionByName, map(report, minutes))


def link_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linking accuracy per city box, with one linker per box that knows only the box's users.

    A user is one label of one source.  Trajectories of all boxes are built
    and split in one job; a box without enough data has zero counts.
    """
    user = F.struct("region", "source", "label").alias("label")
    traj = to_trajectories(region_points(spark, data_dir).select(user, "ts", "lat", "lon"), "10min", SPLIT_MIN_POINTS)
    split = publish(sp.stratified_split(traj).withColumn("region", F.col("label.region")), "region_split", ("region",))
    users = {r["region"]: r["users"] for r in
             split.filter(F.col("split") == "train").groupBy("region").agg(F.count_distinct("label").alias("users")).collect()}
    columns = ["region", "users", "n", "loss", "accuracy", "top5_accuracy"]
    empty = (read_table(spark, data_dir, "city_boxes").select(F.col("name").alias("region"), F.lit(0).cast("long").alias("users"),
                                                              F.expr("0L AS n"), *[F.lit(None).cast("double").alias(c) for c in columns[3:]])
             .where(~F.col("region").isin(list(users))))
    parts = [empty]
    for region, n_users in users.items():
        here = split.filter(F.col("region") == region).drop("region")
        scores = lk.evaluate(fit_on_split(here), here.filter(F.col("split") == "test"))
        parts.append(scores.select(F.lit(region).alias("region"), F.lit(n_users).alias("users"), *columns[2:]))
    return reduce(DataFrame.unionByName, parts)


def venue_category_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better check-in trajectories are linked to their users when the venue category is known."""
    split = split_table(spark, data_dir, dataset="checkin", extras=("category",))
    users = split.filter(F.col("split") == "train").agg(F.count_distinct("label")).scalar()

    def measured(extras: Sequence[str]) -> DataFrame:
        return lk.evaluate(fit_on_split(split, extras), split.filter(F.col("split") == "test")).select(
            F.lit(bool(extras)).alias("with_category"), users.alias("users"), "n", "loss", "accuracy", "top5_accuracy")
    return measured(()).unionByName(measured(("category",)))


def model_save_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted codes, scaler and sequence length, restore them in a new session, compare."""
    train = train_side(spark, data_dir)
    vocab, scaler = enc.fit_vocabulary(train), enc.fit_scaler(train)
    T = sq.fixed_length(train)
    path = os.path.join(work_dir(spark), "trajlens", "models", "encoders",
                        f"run-{os.urandom(6).hex()}")
    save_model(path, {"vocabulary": vocab, "scaler": scaler}, params={"T": T})
    other = spark.newSession()
    tables, params = load_model(other, path)
    traj = trajectories(spark, data_dir)
    traj_o = trajectories(other, data_dir)

    def same(a: DataFrame, b: DataFrame) -> bool:
        return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()

    coded = same(enc.encode_ordinal(traj, vocab), enc.encode_ordinal(traj_o, tables["vocabulary"]))
    normed = same(enc.normalize(traj, scaler), enc.normalize(traj_o, tables["scaler"]))
    seqs = sq.collect_sequences(traj)
    padded = same(sq.pad_sequences(seqs, T), sq.pad_sequences(sq.collect_sequences(traj_o), int(params["T"])))
    rows = [("vocabulary", tables["vocabulary"].count(), coded),
            ("scaler", tables["scaler"].count(), normed),
            ("length", 1, padded and int(params["T"]) == T)]
    return spark.createDataFrame(rows, "item string, n_rows bigint, same boolean")


def synth_realism_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close the synthetic trajectories come to the real test steps they stand for."""
    _, params = load_model(spark, stored_generator(spark, data_dir))
    real = sy.keep_last(test_side(spark, data_dir), int(params["T"]))
    return realism(real, synth_predict(spark, data_dir), grid_of(spark, data_dir, TRACE_BOX))


def synth_home_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a user's synthetic trajectories reveal their real night-time home cell.

    Home cells (most visited night-time cell of the riverside grid) are found
    for each test user on the real test trajectories and on their synthetic
    copies from the stored generator.  One row per side pair: users with a
    real home, users whose synthetic rows have one too, and the share of those
    whose synthetic home equals the real one.
    """
    from trajlens.operators import grid as g

    grid = grid_of(spark, data_dir, TRACE_BOX)
    real = g.home_cells(g.grid_assign(test_side(spark, data_dir), grid))
    fake = g.home_cells(g.grid_assign(synth_predict(spark, data_dir), grid))
    r = real.select("label", F.col("cell_row").alias("r_row"), F.col("cell_col").alias("r_col"))
    f = fake.select("label", F.col("cell_row").alias("f_row"), F.col("cell_col").alias("f_col"))
    both = r.join(f, "label", "left")
    same = (F.col("r_row") == F.col("f_row")) & (F.col("r_col") == F.col("f_col"))
    return both.agg(F.count(F.lit(1)).alias("users"),
                    F.count("f_row").alias("users_with_synthetic_home"),
                    F.sum(F.coalesce(same, F.lit(False)).cast("long")).alias("same_home"),
                    (F.sum(F.coalesce(same, F.lit(False)).cast("double"))
                     / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("share"))
