"""Encoders fitted on training rows and kept as small tables.

* vocabulary ``(feature, value, code)``: code = 0-based rank of the value
  among the sorted distinct values of the feature;
* classes ``(label, code)``: the users seen in training, by ascending label;
* scaler, one row ``lat_min, lat_max, lon_min, lon_max``.

Applying an encoder is a join with its table; the planner broadcasts the
table when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajlens.operators.ranking import dense_rank

CATEGORICALS = ("weekday", "hour")


def fit_vocabulary(df: DataFrame, features: Sequence[str] = CATEGORICALS) -> DataFrame:
    """Table ``feature, value, code`` of the distinct values of each feature, ranked."""
    out = None
    for f in features:
        values = df.select(F.col(f).cast("long").alias("value")).filter(F.col("value").isNotNull()).distinct()
        coded = dense_rank(values, ["value"], "code").select(
            F.lit(f).alias("feature"), "value", F.col("code").cast("int").alias("code"))
        out = coded if out is None else out.unionByName(coded)
    return out


def vocab_sizes(vocab: DataFrame, features: Sequence[str] = CATEGORICALS) -> DataFrame:
    """Rows ``feature, size`` in the order of ``features``."""
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    return (vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("size"))
            .withColumn("_o", order).orderBy("_o").drop("_o"))


def distinct_sizes(df: DataFrame, features: Sequence[str] = CATEGORICALS) -> DataFrame:
    """Exact distinct count of each feature over all rows, one row per feature."""
    counts = df.agg(*[F.count_distinct(f).alias(f) for f in features])
    return counts.unpivot([], list(features), "feature", "size").select(
        "feature", F.col("size").cast("long"))


def feature_codes(vocab: DataFrame, feature: str) -> DataFrame:
    return vocab.filter(F.col("feature") == feature).select("value", "code")


def encode_ordinal(df: DataFrame, vocab: DataFrame, features: Sequence[str] = CATEGORICALS,
                   suffix: str = "_code") -> DataFrame:
    """Add ``<feature>_code`` for each feature; a value missing from the vocabulary fails the job."""
    out = df
    for f in features:
        codes = feature_codes(vocab, f).withColumnRenamed("value", f"_{f}_v").withColumnRenamed(
            "code", f"{f}{suffix}")
        out = out.join(codes, F.col(f).cast("long") == F.col(f"_{f}_v"), "left").drop(f"_{f}_v")
        missing = F.raise_error(F.concat(F.lit(f"value of {f} not in the fitted vocabulary: "),
                                         F.col(f).cast("string")))
        out = out.withColumn(f"{f}{suffix}",
                             F.when(F.col(f"{f}{suffix}").isNull(), missing.cast("int"))
                             .otherwise(F.col(f"{f}{suffix}")))
    return out


def one_hot(code: Column, k: int) -> Column:
    """Indicator array of length ``k`` with 1 at ``code`` (0-based); all zeros for a null code."""
    if k == 0:
        return F.expr("cast(array() as array<int>)")
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: F.coalesce((i == code).cast("int"), F.lit(0)))


def argmax_code(scores: Column) -> Column:
    """0-based position of the largest score; the lowest position wins a tie."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def decode_codes(df: DataFrame, vocab: DataFrame, feature: str, code_col: str,
                 out: str | None = None) -> DataFrame:
    """Map a code column back to the feature's value."""
    codes = feature_codes(vocab, feature).select(F.col("code").alias("_c"),
                                                 F.col("value").cast("int").alias(out or feature))
    return df.join(codes, F.col(code_col) == F.col("_c"), "left").drop("_c")


def fit_classes(train: DataFrame) -> DataFrame:
    """Table ``label, code``: distinct training users coded by ascending label."""
    labels = train.select("label").distinct()
    return dense_rank(labels, ["label"], "code").select("label", F.col("code").cast("int"))


def encode_labels(df: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """One row per tid: one-hot ``target`` over the ``k`` classes (zeros when unseen) and ``seen``."""
    pairs = df.select("tid", "label").distinct()
    joined = pairs.join(classes, "label", "left")
    return joined.select("tid", "label", one_hot(F.col("code"), k).alias("target"),
                         F.col("code").isNotNull().alias("seen"))


def fit_scaler(train: DataFrame) -> DataFrame:
    """One row ``lat_min, lat_max, lon_min, lon_max`` of the training coordinates."""
    return train.agg(F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
                     F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"))


def _span(lo: Column, hi: Column) -> Column:
    span = hi - lo
    return F.when(span == 0, F.lit(1.0)).otherwise(span)


def _ranges(scaler: DataFrame) -> dict[str, Column]:
    """The scaler's four bounds as one scalar subquery: the one-row table is read once per plan."""
    packed = scaler.select(F.struct("lat_min", "lat_max", "lon_min", "lon_max").alias("s")).scalar()
    return {c: packed.getField(c) for c in ("lat_min", "lat_max", "lon_min", "lon_max")}


def normalize(df: DataFrame, scaler: DataFrame, lat: str = "lat", lon: str = "lon",
              out_lat: str = "lat_n", out_lon: str = "lon_n", low: float = -1.0, high: float = 1.0) -> DataFrame:
    """Min-max scale to ``[low, high]`` with the fitted ranges; no clipping, a zero range counts as 1."""
    r = _ranges(scaler)
    z_lat = F.lit(low) + (F.col(lat) - r["lat_min"]) * (high - low) / _span(r["lat_min"], r["lat_max"])
    z_lon = F.lit(low) + (F.col(lon) - r["lon_min"]) * (high - low) / _span(r["lon_min"], r["lon_max"])
    return df.withColumn(out_lat, z_lat).withColumn(out_lon, z_lon)


def denormalize(df: DataFrame, scaler: DataFrame, lat_n: str = "lat_n", lon_n: str = "lon_n",
                out_lat: str = "lat", out_lon: str = "lon", low: float = -1.0, high: float = 1.0) -> DataFrame:
    """Inverse of ``normalize`` with the same range and zero-range rule."""
    r = _ranges(scaler)
    x_lat = r["lat_min"] + (F.col(lat_n) - low) * _span(r["lat_min"], r["lat_max"]) / (high - low)
    x_lon = r["lon_min"] + (F.col(lon_n) - low) * _span(r["lon_min"], r["lon_max"]) / (high - low)
    return df.withColumn(out_lat, x_lat).withColumn(out_lon, x_lon)


def clip(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """Coordinates moved into the fitted ranges, which matters where a range is a single value."""
    r = _ranges(scaler)
    return df.withColumns({c: F.least(F.greatest(F.col(c), r[f"{c}_min"]), r[f"{c}_max"]) for c in ("lat", "lon")})
