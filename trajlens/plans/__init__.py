"""Named jobs: each reads the tables of a data folder and returns one result DataFrame.

Every job is a function ``(spark, data_dir, **params) -> DataFrame`` whose
``data_dir`` holds one Parquet table per raw layout (``gps_trace``,
``sensor_records``, ``sensor_fixes``, ``checkins``, ``track_lines``,
``city_boxes``).  Where a job has a reference SQL statement of what it
returns, it sits beside the module as ``<job>.sql``.
"""

from __future__ import annotations

import os


def reference_sql(name: str) -> str:
    """Text of the SQL statement that states what job ``name`` returns."""
    with open(os.path.join(os.path.dirname(__file__), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    folder = os.path.dirname(__file__)
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
