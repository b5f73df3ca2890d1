"""Summary jobs: approximate counts and quantiles, distances, category hours, regional users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajlens.functions.geo import haversine_km, rounded_miles
from trajlens.functions.time import to_micros
from trajlens.operators import sequences as sq
from trajlens.operators.bbox import join_regions
from trajlens.operators.trajectories import to_trajectories
from trajlens.plans.grid import trace_cells
from trajlens.plans.points import all_source_points, checkin_point_table, dataset_points
from trajlens.sources.tables import read_table

HLL_LG_K = 14


def approx_cell_users(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per grid cell from mergeable HLL sketches.

    Each task builds one sketch per cell and only the sketches are shuffled.
    Small cells stay in the sketch's exact list mode.
    """
    cells = trace_cells(spark, data_dir)
    sketches = cells.groupBy("cell_row", "cell_col").agg(F.hll_sketch_agg("label", lg_k).alias("s"))
    return sketches.select("cell_row", "cell_col", F.hll_sketch_estimate("s").cast("long").alias("users"))


def approx_length_quantiles(spark: SparkSession, data_dir: str,
                            qs: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99)) -> DataFrame:
    """Quantiles of trajectory length from the length histogram.

    Lengths take few distinct values (a week's bucket count bounds them), so
    the histogram is small and gives the exact order statistic, which lies
    within any rank tolerance.
    """
    return sq.length_quantiles(to_trajectories(dataset_points(spark, data_dir)), qs)


def haversine_steps(traj: DataFrame) -> DataFrame:
    w = Window.partitionBy("tid").orderBy("seq")
    prev = traj.select("tid", "seq", "lat", "lon", F.lag("lat").over(w).alias("plat"),
                       F.lag("lon").over(w).alias("plon"))
    km = haversine_km(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon"))
    return prev.filter(F.col("seq") >= 1).select("tid", "seq", km.alias("km"),
                                                 rounded_miles(km).alias("miles"))


def trajectory_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles, step count and time span of every trajectory, in one pass per trajectory."""
    traj = to_trajectories(dataset_points(spark, data_dir))
    w = Window.partitionBy("tid").orderBy("seq")
    km = haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon"))
    steps = traj.select("tid", "label", "ts", rounded_miles(km).alias("m"))
    out = steps.groupBy("tid", "label").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.coalesce(F.sum("m"), F.lit(0.0)).alias("miles"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    minutes = (to_micros(F.col("last_ts")) - to_micros(F.col("first_ts"))) / F.lit(60_000_000.0)
    return out.withColumn("minutes", minutes)


def checkin_category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins and distinct users per category code and UTC hour."""
    pts = checkin_point_table(spark, data_dir)
    return (pts.groupBy("category", F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("checkins"), F.count_distinct("label").alias("users")))


def region_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = all_source_points(spark, data_dir, boxed=False)
    return join_regions(pts, read_table(spark, data_dir, "city_boxes"))


def join_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of the four sources tagged with each city box that contains it."""
    return region_points(spark, data_dir).select("source", "label", "ts", "lat", "lon", "region")


def region_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and points per city box, source and day."""
    tagged = region_points(spark, data_dir)
    return (tagged.groupBy("region", "source", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("points"), F.count_distinct("label").alias("users")))


def haversine_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded-haversine miles between consecutive points of every trajectory."""
    return haversine_steps(to_trajectories(dataset_points(spark, data_dir)))
