"""Points to user-week trajectories.

A trajectory is one user's resampled points in one (year, week): the
calendar year paired with the ISO week by default, so a week that spans New
Year is cut in two and the last days of December can share a key with the
first week of January (``iso_year=True`` pairs the ISO year instead).  Steps:

1. resample: mean position per user, hour and time bucket (``resample_points``);
2. key each row by (label, year, week) and number it in time order;
3. drop user-weeks with fewer than ``min_points`` resampled rows;
4. give each kept user-week a dense 0-based ``tid`` in key order.

Resampling is a hash aggregate with map-side partial aggregation, so a user
holding a large share of raw points never lands in one task.  After it a
user-week holds at most one row per bucket of its week, which bounds every
per-user-week window that follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajlens.functions.time import iso_year as iso_year_of
from trajlens.functions.time import resample_time
from trajlens.operators.ranking import dense_rank
from trajlens.storage import stage as stage_table

DEFAULT_RESOLUTION = "10min"
KEY = ("label", "year", "week")


def resample_points(points: DataFrame, resolution: str | None = DEFAULT_RESOLUTION,
                    extras: Sequence[str] = ()) -> DataFrame:
    """Mean ``lat, lon`` and point count ``n`` per label, hour, time bucket and extra column.

    The row's ``ts`` is the later of its bucket start and its hour start.
    Every point counts, repeats included.  Rows with a null key are dropped.
    """
    keys = ["label", *extras]
    valid = points.filter(F.col("ts").isNotNull())
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    return (valid.groupBy(*keys[:1], resample_time(F.col("ts"), resolution).alias("ts"), *keys[1:])
            .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("n"))
            .select("label", "ts", "lat", "lon", "n", *extras))


def add_week_key(df: DataFrame, iso_year: bool = False) -> DataFrame:
    """Add ``year`` (calendar, or ISO with ``iso_year``) and ``week`` (ISO week) of ``ts``."""
    year = iso_year_of(F.col("ts")) if iso_year else F.year("ts")
    return df.withColumn("year", year).withColumn("week", F.weekofyear("ts"))


def _week_window(extras: Sequence[str] = ()):
    return Window.partitionBy(*KEY).orderBy("ts", *extras)


def filter_min_points(resampled: DataFrame, min_points: int = 2, iso_year: bool = False) -> DataFrame:
    """Resampled rows of the user-weeks that have at least ``min_points`` rows."""
    keyed = add_week_key(resampled, iso_year)
    whole = Window.partitionBy(*KEY)
    return keyed.withColumn("_n", F.count(F.lit(1)).over(whole)).filter(F.col("_n") >= min_points).drop("_n")


def order_points(resampled: DataFrame, iso_year: bool = False, extras: Sequence[str] = ()) -> DataFrame:
    """Add ``seq``: 0-based position of each row in time order within its user-week."""
    keyed = add_week_key(resampled, iso_year)
    return keyed.withColumn("seq", (F.row_number().over(_week_window(extras)) - 1).cast("int"))


def assign_tid(rows: DataFrame) -> DataFrame:
    """One row per distinct (label, year, week) with its dense 0-based ``tid`` in key order."""
    keys = rows.select(*KEY).distinct()
    return dense_rank(keys, list(KEY), "tid")


def to_trajectories(points: DataFrame, resolution: str | None = DEFAULT_RESOLUTION,
                    min_points: int = 2, extras: Sequence[str] = (), iso_year: bool = False,
                    keep_week: bool = False, stage: bool = True) -> DataFrame:
    """User-week trajectories ``label, tid, seq, ts, lat, lon, weekday, hour [, extras]``.

    One window pass over the user-week partitions computes both the row
    count (for ``min_points``) and ``seq``.  The kept rows are then stored
    (``stage``), so that ranking their distinct keys into ``tid`` and joining
    the ranks back read the stored rows rather than scanning and resampling
    the raw points a second time.
    """
    extras = list(extras)
    res = resample_points(points, resolution, extras)
    keyed = add_week_key(res, iso_year)
    w = _week_window(extras)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = (keyed.withColumn("_n", F.count(F.lit(1)).over(whole))
                .withColumn("seq", (F.row_number().over(w) - 1).cast("int"))
                .filter(F.col("_n") >= min_points)
                .drop("_n"))
    if stage:
        numbered = stage_table(numbered, "kept_user_weeks")
    tids = assign_tid(numbered)
    out = numbered.join(tids, list(KEY), "inner")
    cols = ["label", "tid", "seq", "ts", "lat", "lon",
            F.weekday("ts").alias("weekday"), F.hour("ts").alias("hour"), *extras]
    if keep_week:
        cols += ["year", "week"]
    return out.select(*cols)
