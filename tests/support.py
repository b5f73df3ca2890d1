"""Helpers shared by the tests: a Spark session, DuckDB views over a data folder, row comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd

TABLES = ("gps_trace", "sensor_records", "sensor_fixes", "checkins", "track_lines", "city_boxes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def make_spark():
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[4]").appName("trajlens-tests")
             .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.shuffle.partitions", "8").config("spark.sql.session.timeZone", "UTC")
             .config("spark.driver.memory", "4g")
             # A new folder each time: results stored by earlier code must not be read back.
             .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="trajlens-test-"))
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.value
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).value
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, tol: float = 1e-9) -> None:
    """Equal as multisets of rows, column by column in order; doubles within ``tol``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    a, b = rows_of(got), rows_of(duck_pdf)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, tol), f"row {i} differs:\n spark     {x}\n reference {y}"
