"""Trajectory selection and train / validation / test splits of whole trajectories.

Random choices come from ``md5("<seed>:<purpose>:<tid>")``, so they depend
on neither partitioning nor row order, and reruns with the same seed give
the same split.  Per-user windows run over one row per trajectory, and a
user has at most one trajectory per week of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajlens.operators.ranking import dense_rank

DEFAULT_SEED = 11


def draw_key(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A pseudo-random hex text per key, fixed by seed and purpose."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))


def unit_draw(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A pseudo-random number in (0, 1) per key, from the first 13 hex digits of its md5."""
    h = draw_key(seed, purpose, *keys)
    x = F.conv(F.substring(h, 1, 13), 16, 10).cast("double")
    return (x + 0.5) / F.lit(float(16 ** 13))


def trajectory_users(traj: DataFrame) -> DataFrame:
    """Distinct ``(label, tid)`` pairs."""
    return traj.select("label", "tid").distinct()


def filter_min_trajectories(traj: DataFrame, min_trajectories: int = 10) -> DataFrame:
    """Rows of users with at least ``min_trajectories`` distinct tids (a left semi-join)."""
    users = (trajectory_users(traj).groupBy("label").agg(F.count(F.lit(1)).alias("_k"))
             .filter(F.col("_k") >= min_trajectories).select("label"))
    return traj.join(users, "label", "left_semi")


def semi_join_tids(traj: DataFrame, tids: DataFrame) -> DataFrame:
    """All rows of the listed trajectories, each once however often a tid is listed."""
    return traj.join(tids.select("tid"), "tid", "left_semi")


def per_user_holdout(pairs: DataFrame, fraction: float, seed: int, purpose: str) -> DataFrame:
    """Per user with ``n`` tids, exactly ``min(max(floor(n * fraction + 0.5), 1), n - 1)`` get ``held``."""
    w = Window.partitionBy("label").orderBy(draw_key(seed, purpose, "tid"), "tid")
    whole = Window.partitionBy("label")
    n = F.count(F.lit(1)).over(whole)
    k = F.least(F.greatest(F.floor(n * F.lit(float(fraction)) + 0.5), F.lit(1)), n - 1)
    return pairs.withColumn("held", F.row_number().over(w) <= k)


def stratified_split(traj: DataFrame, test_size: float = 0.2, min_trajectories: int = 10,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep users with enough trajectories and add ``split`` = ``train`` or ``test`` per whole tid."""
    kept = filter_min_trajectories(traj, min_trajectories)
    pairs = per_user_holdout(trajectory_users(kept), test_size, seed, "test")
    sides = pairs.select("tid", F.when(F.col("held"), "test").otherwise("train").alias("split"))
    return kept.join(sides, "tid", "inner")


def train_valid_test_split(split: DataFrame, valid_size: float = 1 / 8, min_trajectories: int = 8,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Split the train side again per user into train and valid; test rows stay test.

    Train tids of users with fewer than ``min_trajectories`` train tids drop.
    """
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test")
    kept = filter_min_trajectories(train, min_trajectories)
    pairs = per_user_holdout(trajectory_users(kept), valid_size, seed, "valid")
    sides = pairs.select("tid", F.when(F.col("held"), "valid").otherwise("train").alias("split"))
    return kept.join(sides, "tid", "inner").unionByName(test)


def random_holdout(traj: DataFrame, fraction_denominator: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``ceil(n / d)`` of the ``n`` tids, chosen without regard to user, get ``holdout``.

    The tids are ranked globally by their draw with the distributed rank, and
    the threshold comes from a count taken as a scalar subquery.
    """
    pairs = trajectory_users(traj).withColumn("_h", draw_key(seed, "holdout", "tid"))
    ranked = dense_rank(pairs, ["_h", "tid"], "_r")
    n = ranked.agg(F.count(F.lit(1))).scalar()
    k = F.ceil(n / F.lit(float(fraction_denominator)))
    return ranked.select("tid", "label", (F.col("_r") < k).alias("holdout"))
