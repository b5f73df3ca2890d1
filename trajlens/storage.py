"""Where jobs write their tables, and how a finished result is reused.

Output goes under the shared folder named by ``spark.checkpoint.dir``.  A
session without that setting gets a private folder only when it runs in
local mode; on a cluster the setting is required, because a machine-local
folder is not visible to other executors.

Each write lands in a fresh run folder and is marked complete only after all
of its tables are committed, so a run stopped midway leaves nothing that a
later run would read.  Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMPLETE_MARKER = "_COMPLETE"
_ROOT = "trajlens"
# Bumped whenever the stored layout of reusable results changes, so a run
# never reads tables written in an older layout.
LAYOUT_VERSION = 4


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="trajlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Files and folders directly inside ``folder``, without hidden ones."""
    fs, p = _fs(spark, folder)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.getPath().getName()[0] not in "._")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file that appears under its name only when it is complete."""
    fs, p = _fs(spark, path)
    part = p.suffix(f".{uuid.uuid4().hex}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(part, p):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small marker file (names starting with ``_`` are hidden from table scans)."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def complete_runs(spark: SparkSession, folder: str) -> dict[str, dict]:
    """The complete runs of a folder, oldest first, and what their markers say; a marker cut short doesn't count."""
    found = {}
    for run in list_children(spark, folder):
        if path_exists(spark, f"{run}/{COMPLETE_MARKER}"):
            try:
                found[run] = json.loads(read_marker(spark, f"{run}/{COMPLETE_MARKER}"))
            except json.JSONDecodeError:
                continue
    return found


def run_name() -> str:
    """A new folder name; names sort by the time they were made."""
    return f"run-{time.strftime('%Y%m%dT%H%M%S')}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:10]}"


def input_version(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """The tables' paths with the sizes and times of their files, so that changed input has another key."""
    found = [data_dir]
    for table in sorted(tables):
        fs, p = _fs(spark, f"{data_dir}/{table}.parquet")
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join([found[0], *sorted(found[1:])])


def param_key(params: Mapping[str, object]) -> str:
    """A folder name that spells every parameter, plus a short hash of the input."""
    parts = [f"layout={LAYOUT_VERSION}"]
    for k in sorted(params):
        v = params[k]
        if k == "source":
            v = hashlib.sha1(str(v).encode("utf-8")).hexdigest()[:12]
        parts.append(f"{k}={str(v).replace('/', '_').replace(' ', '')}")
    return ",".join(parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the work folder."""
    return os.path.join(work_dir(spark), _ROOT, *parts, run_name())


def publish(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a result table to a fresh folder and return it read back.

    Reading the written table cuts the lineage, so later steps and task
    retries start from stored data instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate table and continue from the stored copy.

    Used where a plan would otherwise read its input twice (for example to
    rank keys and then join the ranks back): both branches then read the
    stored table instead of recomputing the upstream scan and aggregates.
    """
    return publish(df, f"stage/{name}")


def reuse_or_build(spark: SparkSession, name: str, params: Mapping[str, object],
                   build: Callable[[], Mapping[str, DataFrame]],
                   partition_by: Mapping[str, tuple[str, ...]] | None = None) -> dict[str, DataFrame]:
    """Read the tables of a complete earlier run with equal parameters, else build and store them.

    The folder spells every parameter; a run counts only once its marker is
    written after all tables, so a partial run is never read.
    """
    fs, base = _fs(spark, os.path.join(work_dir(spark), _ROOT, name, param_key(params)))
    # Spelled as in listings: within a plan, Spark shares the scans of a new and of a reused table only if their paths are equal.
    base = str(fs.makeQualified(base).toString())
    for run, schemas in complete_runs(spark, base).items():
        return {t: _read_table(spark, f"{run}/{t}", s) for t, s in schemas.items()}
    run = os.path.join(base, run_name())
    tables = build()
    schemas = {}
    for t, df in tables.items():
        writer = df.write.mode("errorifexists")
        if partition_by and t in partition_by:
            writer = writer.partitionBy(*partition_by[t])
        writer.parquet(f"{run}/{t}")
        schemas[t] = df.schema.json()
    # The marker keeps each table's schema: an empty table partitioned by a
    # column leaves no data files to infer a schema from.
    write_marker(spark, f"{run}/{COMPLETE_MARKER}", json.dumps(schemas, sort_keys=True))
    return {t: _read_table(spark, f"{run}/{t}", s) for t, s in schemas.items()}


def _read_table(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    return spark.read.schema(StructType.fromJson(json.loads(schema_json))).parquet(path)
