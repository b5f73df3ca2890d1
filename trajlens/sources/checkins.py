"""Venue check-ins: ``user_id, venue_id, category_id, category, lat, lon, tz_offset, utc_time``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajlens.functions.time import parse_utc_text
from trajlens.operators.ranking import dense_rank

# utc_time looks like "Mon Nov 27 00:51:28 +0000 2023"; the day name is cut off
# because the parser cannot read it.
CHECKIN_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def checkin_time(col: str = "utc_time"):
    return parse_utc_text(F.substring(F.col(col), 5, 1 << 20), CHECKIN_TIME_PATTERN)


def category_codes(checkins: DataFrame) -> DataFrame:
    """Code table ``category_id, category``: 0-based rank of each distinct category id.

    The category name text (its case, spacing or tail) plays no part.  The
    ranking runs distributed over the distinct ids.
    """
    ids = checkins.select("category_id").filter(F.col("category_id").isNotNull()).distinct()
    return dense_rank(ids, ["category_id"], "category").select(
        "category_id", F.col("category").cast("int").alias("category"))


def checkin_points(checkins: DataFrame, codes: DataFrame) -> DataFrame:
    """Points ``label, ts, lat, lon, category`` of every check-in whose time parses.

    No box is applied; ``tz_offset`` is ignored.  Repeated rows stay repeated.
    """
    pts = checkins.select(F.col("user_id").alias("label"), checkin_time().alias("ts"),
                          "lat", "lon", "category_id").filter(F.col("ts").isNotNull())
    return pts.join(codes, "category_id", "inner").select("label", "ts", "lat", "lon", "category")
