"""Track files: one text line per row, ``user_dir, file_name, line_no, line``.

Each file starts with a preamble; fix lines read
``lat,lon,0,altitude_feet,days_since_1899-12-30,yyyy-MM-dd,HH:mm:ss``.
A line is a fix when, trimmed, it has exactly seven comma-separated fields
with numeric latitude and longitude and a valid date and time; everything
else (preamble, lines cut off mid-write) is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.functions.geo import in_box
from trajlens.functions.time import parse_wallclock
from trajlens.sources.tables import Box

# Any run of Unicode white space (tab, carriage return, no-break space, ...).
_WS_RUN = r"(?U)\s+"


def read_track_tree(spark: SparkSession, root: str, pattern: str = "*/Trajectory/*.plt") -> DataFrame:
    """Read a tree of ``<user>/Trajectory/*.plt`` files into ``user_dir, file_name, line``.

    The user directory and file name come from each line's file path.
    """
    lines = spark.read.text(f"{root.rstrip('/')}/{pattern}").select("value", "_metadata.file_path")
    parts = F.split(F.col("file_path"), "/")
    return lines.select(
        F.element_at(parts, -3).alias("user_dir"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("value").alias("line"))


def parse_fixes(lines: DataFrame, *keep: str) -> DataFrame:
    """Every line's ``label, ts, lat, lon``, whether it is a fix line (``is_fix``) and the columns in ``keep``.

    The line is split once per row: all parsed fields and the flag come out
    of one projection, so a filter tests one column instead of repeating the
    parse in each condition.
    """
    text = F.regexp_replace("line", f"^{_WS_RUN}|{_WS_RUN}$", "")
    fields = F.split(text, ",", -1)
    parsed = lines.select(F.col("user_dir").cast("long").alias("label"), fields.alias("_f"), *keep)
    lat = F.element_at(F.col("_f"), 1).try_cast("double")
    lon = F.element_at(F.col("_f"), 2).try_cast("double")
    date = F.element_at(F.col("_f"), 6)
    tod = F.element_at(F.col("_f"), 7)
    ts = F.when(date.rlike(r"^\d{4}-\d{2}-\d{2}$") & tod.rlike(r"^\d{2}:\d{2}:\d{2}$"),
                parse_wallclock(F.concat_ws(" ", date, tod), "yyyy-MM-dd HH:mm:ss"))
    typed = parsed.select("label", F.size("_f").alias("_n"), lat.alias("lat"), lon.alias("lon"), ts.alias("ts"), *keep)
    ok = ((F.col("_n") == 7) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
          & F.col("ts").isNotNull() & F.col("label").isNotNull())
    return typed.select("label", "ts", "lat", "lon", F.coalesce(ok, F.lit(False)).alias("is_fix"), *keep)


def track_points(lines: DataFrame, box: Box | None = None) -> DataFrame:
    """Points ``label, ts, lat, lon`` of the fix lines, inside the box when one is given."""
    ok = F.col("is_fix")
    if box is not None:
        ok = ok & in_box("lat", "lon", box.south, box.north, box.west, box.east)
    return parse_fixes(lines).filter(ok).select("label", "ts", "lat", "lon")


def clean_whitespace(lines: DataFrame, col: str = "line") -> DataFrame:
    """Trim both ends of each line and collapse every inner run of white space to one space."""
    collapsed = F.regexp_replace(F.col(col), _WS_RUN, " ")
    return lines.withColumn(col, F.regexp_replace(collapsed, r"^ | $", ""))


def write_lines(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write one text line per row."""
    lines.select(col).write.mode("errorifexists").text(path)
