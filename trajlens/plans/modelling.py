"""Jobs that prepare trajectories for modelling: splits, encoders, geohashes and sequences.

The split is stored once per parameter set and read back by every job that
needs its train or test side, so all of them see the same split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.operators import encoders as enc
from trajlens.operators import sequences as sq
from trajlens.operators import splits as sp
from trajlens.operators.geohash import geohash_decode as decode_geohash
from trajlens.operators.geohash import geohash_encode as encode_geohash
from trajlens.operators.persistence import save_model
from trajlens.plans.points import DATASETS, dataset_points
from trajlens.operators.trajectories import to_trajectories
from trajlens.sources.sinks import write_csv
from trajlens.storage import fresh_path, input_version, publish, reuse_or_build, stage

SPLIT_MIN_POINTS = 10


def trajectories(spark: SparkSession, data_dir: str, min_points: int = SPLIT_MIN_POINTS,
                 dataset: str = "trace") -> DataFrame:
    return to_trajectories(dataset_points(spark, data_dir, dataset), "10min", min_points)


def split_table(spark: SparkSession, data_dir: str, test_size: float = 0.2, min_trajectories: int = 10,
                min_points: int = SPLIT_MIN_POINTS, resolution: str = "10min",
                seed: int = sp.DEFAULT_SEED, dataset: str = "trace", extras: Sequence[str] = ()) -> DataFrame:
    """The stored train/test split of one dataset for these parameters, built on first use.

    ``extras`` names further categorical columns that the trajectories carry.
    """
    params = dict(source=input_version(spark, data_dir, DATASETS[dataset]), dataset=dataset, test_size=test_size,
                  min_trajectories=min_trajectories, min_points=min_points, resolution=resolution, seed=seed)
    if extras:
        params["extras"] = "+".join(extras)

    def build():
        traj = to_trajectories(dataset_points(spark, data_dir, dataset, extras), resolution, min_points, extras)
        return {"split": sp.stratified_split(traj, test_size, min_trajectories, seed)}

    # One write, one folder per side: a reader of one side scans only its folder.
    t = reuse_or_build(spark, "split", params, build, partition_by={"split": ("split",)})
    cols = ["label", "tid", "seq", "ts", "lat", "lon", "weekday", "hour", *extras, "split"]
    return t["split"].select(*cols)


def train_side(spark: SparkSession, data_dir: str, dataset: str = "trace", resolution: str = "10min") -> DataFrame:
    return split_table(spark, data_dir, dataset=dataset, resolution=resolution).filter(F.col("split") == "train").drop("split")


def test_side(spark: SparkSession, data_dir: str, dataset: str = "trace", resolution: str = "10min") -> DataFrame:
    return split_table(spark, data_dir, dataset=dataset, resolution=resolution).filter(F.col("split") == "test").drop("split")


def split_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user stratified train/test split of whole trajectories, stored and reused."""
    return split_table(spark, data_dir).select(
        "label", "tid", "seq", "ts", "lat", "lon", "weekday", "hour", "split")


def split_reuse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split twice and count, per user, the rows that only one of the two runs returned."""
    first, second = split_table(spark, data_dir), split_table(spark, data_dir)
    either = first.withColumn("_run", F.lit(1)).unionByName(second.withColumn("_run", F.lit(-1)))
    # Equal rows of both runs cancel out.
    rows = either.groupBy(*first.columns).agg(F.abs(F.sum("_run")).alias("_differ"), F.count_if(F.col("_run") < 0).alias("_n"))
    tids = lambda side: F.count_distinct(F.when((F.col("_n") > 0) & (F.col("split") == side), F.col("tid")))
    return rows.groupBy("label").agg(tids("train").alias("train_tids"), tids("test").alias("test_tids"),
                                     F.sum("_n").alias("n_rows"), F.sum("_differ").alias("changed"))


def filter_min_trajectories(spark: SparkSession, data_dir: str, min_trajectories: int = 10) -> DataFrame:
    """Trajectory rows of users with at least ``min_trajectories`` trajectories."""
    return sp.filter_min_trajectories(trajectories(spark, data_dir), min_trajectories).select(
        "label", "tid", "seq", "lat", "lon")


def train_valid_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train side split again per user into train and valid, about 70/10/20 overall."""
    return sp.train_valid_test_split(split_table(spark, data_dir)).select("label", "tid", "seq", "split")


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unstratified validation set of exactly ceil(n / 8) training trajectories."""
    return sp.random_holdout(train_side(spark, data_dir))


def vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each categorical trajectory column."""
    from trajlens.operators.trajectories import to_trajectories as build
    return enc.distinct_sizes(build(dataset_points(spark, data_dir)))


def length_quantile(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Padded sequence length: the 0.95 quantile of training trajectory lengths."""
    return sq.length_quantile(train_side(spark, data_dir), q)


class FittedEncoders:
    """Encoders fitted on ``train``, by default the train side: vocabulary, scaler, classes and sequence length."""

    def __init__(self, spark: SparkSession, data_dir: str, train: DataFrame | None = None):
        train = train_side(spark, data_dir) if train is None else train
        self.vocab = publish(enc.fit_vocabulary(train), "model/vocabulary")
        self.scaler = publish(enc.fit_scaler(train), "model/scaler")
        self.classes = publish(enc.fit_classes(train), "model/classes")
        sizes = {r["feature"]: int(r["size"]) for r in enc.vocab_sizes(self.vocab).collect()}
        self.k_weekday, self.k_hour = sizes["weekday"], sizes["hour"]
        self.k_classes = self.classes.count()
        self.T = sq.fixed_length(train)


def encoded_steps(traj: DataFrame, fitted: FittedEncoders) -> DataFrame:
    """Trajectory rows with codes and normalized coordinates."""
    coded = enc.encode_ordinal(traj, fitted.vocab)
    return enc.normalize(coded, fitted.scaler)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of weekday and hour fitted on the train side, applied to all trajectories."""
    vocab = enc.fit_vocabulary(train_side(spark, data_dir))
    return enc.encode_ordinal(trajectories(spark, data_dir), vocab).select(
        "tid", "seq", "weekday_code", "hour_code")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-width indicator vectors of weekday and hour."""
    vocab = enc.fit_vocabulary(train_side(spark, data_dir))
    sizes = {r["feature"]: int(r["size"]) for r in enc.vocab_sizes(vocab).collect()}
    coded = enc.encode_ordinal(trajectories(spark, data_dir), vocab)
    return coded.select("tid", "seq", enc.one_hot(F.col("weekday_code"), sizes["weekday"]).alias("weekday_hot"),
                        enc.one_hot(F.col("hour_code"), sizes["hour"]).alias("hour_hot"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot target per trajectory over the training users; unseen users get zeros."""
    classes = enc.fit_classes(train_side(spark, data_dir))
    k = classes.count()
    return enc.encode_labels(trajectories(spark, data_dir), classes, k)


def normalize_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates scaled to [-1, 1] with ranges fitted on the train side; the scaler is stored."""
    scaler = publish(enc.fit_scaler(train_side(spark, data_dir)), "model/scaler")
    return enc.normalize(trajectories(spark, data_dir), scaler).select("tid", "seq", "lat_n", "lon_n")


def denormalize_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized coordinates mapped back to degrees with the stored scaler."""
    scaler = publish(enc.fit_scaler(train_side(spark, data_dir)), "model/scaler")
    normed = enc.normalize(trajectories(spark, data_dir), scaler).select("tid", "seq", "lat_n", "lon_n")
    return enc.denormalize(normed, scaler).select("tid", "seq", "lat", "lon")


def trajectories_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_trajectories(dataset_points(spark, data_dir))


def geohash_encode(spark: SparkSession, data_dir: str, precision: int = 8) -> DataFrame:
    """Geohash text and bits of every trajectory point."""
    return encode_geohash(trajectories_default(spark, data_dir), precision).select(
        "tid", "seq", "geohash", "bits")


def geohash_decode(spark: SparkSession, data_dir: str, precision: int = 8) -> DataFrame:
    """Cell centres of the geohash bits of every trajectory point."""
    hashed = encode_geohash(trajectories_default(spark, data_dir), precision).select("tid", "seq", "bits")
    return decode_geohash(hashed, precision).select("tid", "seq", "lat", "lon")


def collect_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trajectory as one seq-ordered array of steps with its user."""
    return sq.collect_sequences(trajectories_default(spark, data_dir))


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sequence padded in front or cut to ``T`` with a position mask."""
    T = sq.fixed_length(train_side(spark, data_dir))
    return sq.pad_sequences(sq.collect_sequences(trajectories_default(spark, data_dir)), T)


def padded_features(spark: SparkSession, data_dir: str, traj: DataFrame | None = None,
                    fitted: FittedEncoders | None = None) -> tuple[DataFrame, FittedEncoders]:
    fitted = fitted or FittedEncoders(spark, data_dir)
    traj = traj if traj is not None else trajectories_default(spark, data_dir)
    steps = sq.step_features(encoded_steps(traj, fitted), fitted.k_weekday, fitted.k_hour)
    return sq.split_features(steps, fitted.T, fitted.k_weekday, fitted.k_hour), fitted


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded inputs per feature: coordinate pairs, weekday and hour one-hots and the mask."""
    padded, _ = padded_features(spark, data_dir)
    return padded.select("tid", "latlon", "weekday", "hour", "mask")


def steps_to_points(steps: DataFrame, fitted: FittedEncoders) -> DataFrame:
    """Real steps back to trajectory rows: denormalized coordinates, decoded weekday and hour."""
    coded = steps.select("tid", "label", "seq", "lat_n", "lon_n",
                         enc.argmax_code(F.col("weekday_scores").cast("array<double>")).alias("_wc"),
                         enc.argmax_code(F.col("hour_scores").cast("array<double>")).alias("_hc"))
    back = enc.denormalize(coded, fitted.scaler)
    back = enc.decode_codes(back, fitted.vocab, "weekday", "_wc")
    back = enc.decode_codes(back, fitted.vocab, "hour", "_hc")
    return back.select("label", "tid", "seq", "lat", "lon", "weekday", "hour")


def sequences_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded sequences back to trajectory rows, dropping padding and decoding values."""
    padded, fitted = padded_features(spark, data_dir)
    return steps_to_points(sq.sequences_to_steps(padded), fitted)


def generate_with_network(spark: SparkSession, data_dir: str, make_network: Callable, seed: int = sp.DEFAULT_SEED,
                          batch_size: int = 256) -> DataFrame:
    """One synthetic trajectory per trajectory from a caller's trained network, stored as a headed CSV.

    Encoders and the padded length are fitted on all trajectories of at least
    ten points.  ``sequences.batch_generation`` says what the network gets and returns.
    """
    traj = stage(trajectories(spark, data_dir), "network_input")
    fitted = FittedEncoders(spark, data_dir, traj)
    padded, _ = padded_features(spark, data_dir, traj, fitted)
    made = sq.batch_generation(padded, make_network, fitted.T, fitted.k_weekday, fitted.k_hour, seed=seed, batch_size=batch_size)
    fake = steps_to_points(sq.sequences_to_steps(made), fitted)
    return spark.read.option("header", True).schema(fake.schema).csv(write_csv(fake, "exports/network_synthetic"))


def export_training_sequences(spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 1.0) -> DataFrame:
    """Check-in trajectories as padded step vectors with their venue category, for training a network elsewhere.

    Coordinates are scaled to ``[low, high]`` by the train side's ranges, and
    the padded length fits the train side.  Codes cover all exported rows.  The
    sequences are stored in a folder per side, the ranges, codes and length in a
    model folder beside them.  Without a user who has enough trajectories the result is empty.
    """
    features = ("weekday", "hour", "category")
    parts = stage(sp.train_valid_test_split(split_table(spark, data_dir, dataset="checkin", extras=("category",))), "export_rows")
    train = parts.where("split = 'train'")
    length = sq.length_quantile(train).first()
    scaler, vocab = stage(enc.fit_scaler(train), "export_scaler"), stage(enc.fit_vocabulary(parts, features), "export_codes")
    T = int(length["T"]) if length else 1
    sizes = {f: 0 for f in features} | {r["feature"]: int(r["size"]) for r in enc.vocab_sizes(vocab, features).collect()}
    coded = enc.normalize(enc.encode_ordinal(parts, vocab, features), scaler, low=low, high=high)
    path = fresh_path(spark, "exports/training_sequences")
    vectors = sq.step_vectors(coded, sizes, T, ("label", "split")).select("tid", "label", "split", "steps")
    vectors.write.partitionBy("split").parquet(f"{path}/sequences")
    save_model(f"{path}/encoders", {"scaler": scaler, "codes": vocab}, {"T": T, "range": [low, high], "features": sizes})
    return spark.read.schema(vectors.schema).parquet(f"{path}/sequences").select(*vectors.columns)
