"""Declared schemas of the raw layouts and of the tables the jobs produce."""

from pyspark.sql import types as T

GPS_TRACE = T.StructType([
    T.StructField("label", T.LongType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

SENSOR_RECORDS = T.StructType([
    T.StructField("rid", T.LongType()),
    T.StructField("label", T.LongType()),
    T.StructField("tz", T.IntegerType()),
    T.StructField("time", T.LongType()),
    T.StructField("type", T.StringType()),
])

SENSOR_FIXES = T.StructType([
    T.StructField("rid", T.LongType()),
    T.StructField("unix", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("alt", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("h_accuracy", T.DoubleType()),
    T.StructField("h_dop", T.DoubleType()),
    T.StructField("v_accuracy", T.DoubleType()),
    T.StructField("v_dop", T.DoubleType()),
    T.StructField("speed_accuracy", T.DoubleType()),
    T.StructField("time_since_boot", T.DoubleType()),
])

CHECKINS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("venue_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("tz_offset", T.IntegerType()),
    T.StructField("utc_time", T.StringType()),
])

TRACK_LINES = T.StructType([
    T.StructField("user_dir", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CITY_BOXES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
])

POINTS = T.StructType([
    T.StructField("label", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

LAYOUTS = {
    "gps_trace": GPS_TRACE,
    "sensor_records": SENSOR_RECORDS,
    "sensor_fixes": SENSOR_FIXES,
    "checkins": CHECKINS,
    "track_lines": TRACK_LINES,
    "city_boxes": CITY_BOXES,
}
