"""How far synthetic trajectories are from the real ones they stand for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajlens.functions.geo import haversine_km, rounded_miles
from trajlens.operators.grid import Grid, cell_of, on_grid
from trajlens.operators.ranking import dense_rank


def _miles(lat: str | Column, lon: str | Column, other_lat: str | Column, other_lon: str | Column) -> Column:
    as_col = lambda c: F.col(c) if isinstance(c, str) else c
    return rounded_miles(haversine_km(*map(as_col, (lat, lon, other_lat, other_lon))))


def share_distance(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Half the summed difference of the shares of each value, per column: ``measure, value``."""
    def shares(df: DataFrame, side: str) -> DataFrame:
        texts = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        values = texts.unpivot([], df.columns, "measure", "v").groupBy("measure", "v").agg(F.count("*").alias("n"))
        return values.select("measure", "v", (F.col("n") / df.agg(F.count("*")).scalar()).alias(side))
    gap = F.abs(F.coalesce("r", F.lit(0.0)) - F.coalesce("s", F.lit(0.0)))
    both = shares(real, "r").join(shares(synthetic, "s"), ["measure", "v"], "full")
    return both.groupBy("measure").agg(F.least(F.sum(gap) / 2, F.lit(1.0)).alias("value"))


def largest_share_gap(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Largest difference, over all x, between the shares of values up to x; one column in, ``value`` out.

    Values are counted first.  A value's running counts come from ranks over
    all of them, so no task sorts more than its range of values.
    """
    name = real.columns[0]
    sides = (real.select(F.col(name).alias("x"), F.lit(1).alias("r")).unionByName(
        synthetic.select(F.col(name).alias("x"), F.lit(0).alias("r")))).where("x is not null")
    # Each row gets a place among equal values, so that rows are distinct in the order that is ranked.
    rows = sides.groupBy("x", "r").count().select("x", "r", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("i"))
    pooled = dense_rank(rows, ["x", "r", "i"], "all")
    own = [dense_rank(rows.where(F.col("r") == r), ["x", "i"], "own") for r in (0, 1)]
    ranked = pooled.join(own[0].unionByName(own[1]), ["x", "r", "i"])
    # The last row of a value has all rows up to the value behind it, on its own side and on both.
    last = ranked.groupBy("x").agg(F.max(F.struct("all", "own", "r")).alias("m")).select("m.*")
    n = sides.agg(F.struct(F.sum("r").alias("r"), F.sum(1 - F.col("r")).alias("s"))).scalar()
    mine, other = F.col("own") + 1, F.col("all") - F.col("own")
    upto = lambda r: F.when(F.col("r") == r, mine).otherwise(other)
    return last.agg(F.max(F.abs(upto(1) / n["r"] - upto(0) / n["s"])).alias("value"))


def realism(real: DataFrame, synthetic: DataFrame, grid: Grid) -> DataFrame:
    """Six distances between real steps and the synthetic steps of equal ``tid`` and ``seq``: ``measure, n, value``.

    ``cell``, ``weekday`` and ``hour`` compare shares of steps, ``step_miles``
    and ``trip_miles`` compare distributions of distances, and ``offset_miles``
    is the mean distance between a step and its copy.  ``n`` counts the real
    trajectories; without any the values are null.
    """
    def features(df: DataFrame) -> DataFrame:
        row, col = cell_of(grid, F.col("lat"), F.col("lon"))
        cell = F.when(on_grid(grid, row, col), F.concat_ws(",", row.cast("string"), col.cast("string"))).otherwise("off")
        return df.select(cell.alias("cell"), "weekday", "hour")

    def steps(df: DataFrame) -> DataFrame:
        before = Window.partitionBy("tid").orderBy("seq")
        return df.select("tid", _miles(F.lag("lat").over(before), F.lag("lon").over(before), "lat", "lon").alias("miles"))

    def trips(df: DataFrame) -> DataFrame:
        return steps(df).groupBy("tid").agg(F.coalesce(F.sum("miles"), F.lit(0.0)).alias("miles")).select("miles")

    copies = synthetic.select("tid", "seq", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    offset = real.join(copies, ["tid", "seq"]).agg(F.avg(_miles("lat", "lon", "_lat", "_lon")).alias("value"))
    named = {"step_miles": largest_share_gap(steps(real).select("miles"), steps(synthetic).select("miles")),
             "trip_miles": largest_share_gap(trips(real), trips(synthetic)), "offset_miles": offset}
    found = reduce(DataFrame.unionByName, [df.select(F.lit(m).alias("measure"), "value") for m, df in named.items()],
                   share_distance(features(real), features(synthetic)))
    measures = real.sparkSession.createDataFrame([(m,) for m in ("cell", "weekday", "hour", *named)], "measure string")
    n = real.agg(F.count_distinct("tid")).scalar()
    return measures.join(found, "measure", "left").select("measure", n.alias("n"), "value")
