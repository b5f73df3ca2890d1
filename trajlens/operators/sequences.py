"""Trajectory rows to ordered, padded step sequences and back.

Every sequence belongs to one trajectory, which holds at most one row per
time bucket of its week, so collecting a trajectory into one array is
bounded.  Order always comes from ``seq``, never from row order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_QUANTILE = 0.95


def length_quantile(traj: DataFrame, q: float = DEFAULT_QUANTILE) -> DataFrame:
    """One row ``n, i, T, longest``: ``T`` is the length at 0-based position
    ``i = min(round_half_even(n * q), n - 1)`` of the sorted trajectory lengths.

    Lengths are reduced to a histogram (one row per distinct length, which a
    week's bucket count bounds) before the running sum, so no step sees more
    than that histogram.
    """
    cum, n, longest = _length_histogram(traj)
    i = F.least(F.rint(n * F.lit(float(q))), n - 1).cast("long")
    hit = cum.filter(F.col("cum") > i).agg(F.min("len").alias("T"), F.count(F.lit(1)).alias("_k"))
    # No trajectories: no row, rather than a row of nulls.
    return hit.filter(F.col("_k") > 0).select(
        n.alias("n"), i.alias("i"), F.col("T").cast("int").alias("T"), longest.cast("int").alias("longest"))


def _length_histogram(traj: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Running counts over the distinct lengths, with the total count and the longest length.

    The histogram has one row per distinct length, which a week's bucket
    count bounds, so its unpartitioned running sum stays small.  The total and
    the longest length are scalar subqueries over it.
    """
    lengths = traj.groupBy("tid").agg(F.count(F.lit(1)).alias("len"))
    hist = lengths.groupBy("len").agg(F.count(F.lit(1)).alias("c"))
    run = Window.orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("c").over(run))
    totals = hist.agg(F.struct(F.sum("c").alias("n"), F.max("len").alias("longest"))).scalar()
    return cum, totals.getField("n"), totals.getField("longest")


def length_quantiles(traj: DataFrame, qs: Sequence[float]) -> DataFrame:
    """Rows ``q, length`` for several quantiles from the same length histogram."""
    cum, n, _ = _length_histogram(traj)
    qdf = traj.sparkSession.createDataFrame([(float(q),) for q in qs], "q double")
    # One row per requested quantile: a caller-given list, small by construction.
    pos = qdf.select("q", F.least(F.rint(n * F.col("q")), n - 1).cast("long").alias("i"))
    hit = cum.join(F.broadcast(pos), F.col("cum") > F.col("i"), "inner")
    return hit.groupBy("q").agg(F.min("len").cast("int").alias("length"))


def fixed_length(traj: DataFrame, q: float = DEFAULT_QUANTILE) -> int:
    """The padded length ``T`` as a number (a one-row result); fails when there are no trajectories."""
    row = length_quantile(traj, q).first()
    if row is None:
        raise ValueError("no trajectories to size the padded length from")
    return int(row["T"])


def collect_sequences(traj: DataFrame, fields: Sequence[str] = ("lat", "lon", "weekday", "hour"),
                      keep: Sequence[str] = ("label",)) -> DataFrame:
    """One row per tid: ``n`` and ``steps``, an array of structs ``(seq, *fields)`` in seq order."""
    step = F.struct(F.col("seq").cast("int").alias("seq"), *[F.col(f) for f in fields])
    return (traj.groupBy("tid", *keep)
            .agg(F.array_sort(F.collect_list(step)).alias("steps"))
            .select("tid", *keep, F.size("steps").cast("int").alias("n"), "steps"))


def last_steps(arr: Column, T: int) -> Column:
    """The last ``min(size, T)`` elements of an array (all of it when shorter than ``T``)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(T) + 1, F.lit(1)), F.lit(T))


def first_steps(arr: Column, T: int) -> Column:
    return F.slice(arr, F.lit(1), F.lit(T))


def pad(arr: Column, T: int, zero: Column, padding: str = "pre", truncating: str = "pre") -> Column:
    """Pad or cut an array to length ``T`` with ``zero``.

    ``truncating="pre"`` keeps the last ``T`` elements, ``"post"`` the first;
    ``padding="pre"`` puts the padding in front, ``"post"`` behind.
    """
    kept = last_steps(arr, T) if truncating == "pre" else first_steps(arr, T)
    fill = F.array_repeat(zero, F.lit(T) - F.size(kept))
    return F.concat(fill, kept) if padding == "pre" else F.concat(kept, fill)


def _field_getter(name: str):
    return lambda s: s[name]


def pad_sequences(seqs: DataFrame, T: int, fields: Sequence[str] = ("lat", "lon"),
                  padding: str = "pre", truncating: str = "pre", keep: Sequence[str] = ("label",)) -> DataFrame:
    """One row per tid: each field as an array of length ``T`` and a 0/1 ``mask`` by position."""
    cols = []
    for f in fields:
        arr = F.transform(F.col("steps"), _field_getter(f))
        cols.append(pad(arr, T, F.lit(0.0), padding, truncating).alias(f))
    ones = F.transform(F.col("steps"), lambda s: F.lit(1))
    cols.append(pad(ones, T, F.lit(0), padding, truncating).alias("mask"))
    return seqs.select("tid", *keep, *cols)


def step_features(rows: DataFrame, k_weekday: int, k_hour: int) -> DataFrame:
    """Per step: ``latlon = [lat_n, lon_n]`` and one-hot ``weekday`` and ``hour`` from their codes."""
    from trajlens.operators.encoders import one_hot
    return rows.select(
        "tid", "label", "seq",
        F.array(F.col("lat_n"), F.col("lon_n")).alias("latlon"),
        one_hot(F.col("weekday_code"), k_weekday).alias("weekday"),
        one_hot(F.col("hour_code"), k_hour).alias("hour"))


def split_features(steps: DataFrame, T: int, k_weekday: int, k_hour: int,
                   padding: str = "pre") -> DataFrame:
    """One row per tid with one padded input per feature: latlon, weekday, hour and mask."""
    step = F.struct(F.col("seq").alias("seq"), "latlon", "weekday", "hour")
    seqs = (steps.groupBy("tid", "label").agg(F.array_sort(F.collect_list(step)).alias("steps")))
    zero_pair = F.array(F.lit(0.0), F.lit(0.0))
    zero_wd = F.array_repeat(F.lit(0), k_weekday)
    zero_hr = F.array_repeat(F.lit(0), k_hour)
    s = F.col("steps")
    return seqs.select(
        "tid", "label",
        pad(F.transform(s, lambda x: x["latlon"]), T, zero_pair, padding).alias("latlon"),
        pad(F.transform(s, lambda x: x["weekday"]), T, zero_wd, padding).alias("weekday"),
        pad(F.transform(s, lambda x: x["hour"]), T, zero_hr, padding).alias("hour"),
        pad(F.transform(s, lambda x: F.lit(1)), T, F.lit(0), padding).alias("mask"))


def sequences_to_steps(padded: DataFrame) -> DataFrame:
    """Padded sequences back to one row per real step, ``seq`` counting real steps from 0."""
    zipped = F.arrays_zip("latlon", "weekday", "hour", "mask")
    exploded = padded.select("tid", "label", F.posexplode(zipped).alias("pos", "s"))
    real = exploded.filter(F.col("s.mask") == 1)
    first = F.min("pos").over(Window.partitionBy("tid"))
    return real.select("tid", "label", (F.col("pos") - first).cast("int").alias("seq"),
                       F.col("s.latlon")[0].alias("lat_n"), F.col("s.latlon")[1].alias("lon_n"),
                       F.col("s.weekday").alias("weekday_scores"), F.col("s.hour").alias("hour_scores"))


def flatten_steps(padded: DataFrame) -> DataFrame:
    """Each padded trajectory as one flat array ``x`` of ``T * width`` values, step-major.

    A step holds ``lat_n, lon_n``, the weekday and hour one-hots and the mask.
    """
    per_step = F.transform(
        F.arrays_zip("latlon", "weekday", "hour", "mask"),
        lambda s: F.concat(s["latlon"], s["weekday"].cast("array<double>"),
                           s["hour"].cast("array<double>"), F.array(s["mask"].cast("double"))))
    return padded.select("tid", "label", F.flatten(per_step).alias("x"))


def batch_inference(padded: DataFrame, make_predict: Callable, T: int, width: int,
                    batch_size: int = 256) -> DataFrame:
    """Run a caller's sequence model over all padded trajectories in Arrow batches.

    ``make_predict`` is called once per Python worker and returns a function
    from a ``float[batch, T, width]`` NumPy array to one score per row; the
    model is loaded on the workers, never collected.  Scores depend on the
    rows only, not on batch size or partitioning.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    score = predict_batch_udf(make_predict, return_type=DoubleType(), batch_size=batch_size,
                              input_tensor_shapes=[[T, width]])
    flat = flatten_steps(padded)
    return flat.select("tid", score(F.col("x")).alias("score"))


def noise_values(key: str, n: int, seed: int) -> Column:
    """``n`` standard normal numbers for each value of a column, the same in every run with equal ``seed``."""
    unit = lambda i, which: (F.pmod(F.xxhash64(F.col(key), i, F.lit(which), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.transform(F.sequence(F.lit(1), F.lit(n)),
                       lambda i: F.sqrt(-2 * F.log(unit(i, 0))) * F.cos(2 * math.pi * unit(i, 1)))


def batch_generation(padded: DataFrame, make_network: Callable, T: int, k_weekday: int, k_hour: int,
                     n_noise: int = 100, seed: int = 11, batch_size: int = 256) -> DataFrame:
    """Run a caller's generator network over all padded trajectories and return the sequences it makes.

    ``make_network`` is called once per Python worker.  It returns a function
    of the NumPy arrays ``latlon [batch, T, 2]``, ``weekday [batch, T,
    k_weekday]``, ``hour [batch, T, k_hour]``, ``mask [batch, T]`` and ``noise
    [batch, n_noise]``, which gives a dict with new arrays ``latlon``,
    ``weekday`` and ``hour`` of the same shapes; the latter two are scores.
    The result has the layout of ``split_features`` and the mask of the input,
    so ``sequences_to_steps`` reads it.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, DoubleType

    widths = {"latlon": 2, "weekday": k_weekday, "hour": k_hour}

    def make_flat() -> Callable:
        network = make_network()

        def predict(latlon, weekday, hour, mask, noise):
            made = network(latlon, weekday, hour, mask, noise)
            return np.concatenate([made[name] for name in widths], axis=2).reshape(len(mask), -1)
        return predict
    run = predict_batch_udf(make_flat, return_type=ArrayType(DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[*([T, width] for width in widths.values()), [T], [n_noise]])
    flat = [F.flatten(name).cast("array<double>") for name in widths]
    made = padded.select("tid", "label", "mask", run(
        *flat, F.col("mask").cast("array<double>"), noise_values("tid", n_noise, seed)).alias("_made"))

    def steps(name: str, first: int) -> Column:
        step = sum(widths.values())
        return F.transform(F.sequence(F.lit(0), F.lit(T - 1)),
                           lambda i: F.slice("_made", i * step + first, widths[name])).alias(name)
    return made.select("tid", "label", steps("latlon", 1), steps("weekday", 3), steps("hour", 3 + k_weekday), "mask")


def step_vectors(rows: DataFrame, sizes: Mapping[str, int], T: int, keep: Sequence[str] = ("label",)) -> DataFrame:
    """One row per tid with ``steps``: ``T`` vectors ``[lat_n, lon_n, a one-hot per feature, mask]``.

    ``sizes`` names the features in order with their numbers of codes, read
    from ``<feature>_code``.  Short trajectories are padded in front with
    zeros, long ones keep their last ``T`` steps.
    """
    from trajlens.operators.encoders import one_hot
    width = 3 + sum(sizes.values())
    # Only codes are collected; the wide vectors are made from them afterwards.
    step = F.struct("seq", "lat_n", "lon_n", *[f"{f}_code" for f in sizes])
    seqs = rows.groupBy("tid", *keep).agg(F.array_sort(F.collect_list(step)).alias("steps"))

    def vector(s: Column) -> Column:
        hot = [one_hot(s[f"{f}_code"], k).cast("array<double>") for f, k in sizes.items()]
        return F.concat(F.array(s["lat_n"], s["lon_n"]), *hot, F.array(F.lit(1.0)))
    return seqs.select("tid", *keep, pad(F.transform(last_steps(F.col("steps"), T), vector), T,
                                         F.array_repeat(F.lit(0.0), width)).alias("steps"))
