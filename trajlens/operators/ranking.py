"""Global ranks without a single-partition window.

An unpartitioned window moves every row to one task.  Instead the distinct
keys are range-partitioned and sorted within each partition, numbered
locally, and shifted by the number of keys in earlier partitions.  The table
of per-partition counts has one row per partition, a bound fixed by the
partition count, so it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajlens.storage import stage

_LOCAL_BITS = 33


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_rank(keys: DataFrame, order: Sequence[str | Column], out: str = "rank",
               num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ascending ``order`` as column ``out``.

    The rows must be distinct in ``order`` (pass the distinct keys); the
    position is then the dense rank.  The key table is range-partitioned and
    stored once; the per-partition counts are a tiny aggregate over it.
    """
    n = _num_partitions(keys, num_partitions)
    cols = list(keys.columns)
    ranged = keys.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = ranged.select(*cols, F.shiftright(mid, _LOCAL_BITS).alias("_part"),
                           (mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"))
    # The partition numbers depend on range bounds sampled when the exchange
    # runs.  Storing the tagged keys once makes the counts and the join read
    # the same numbering even if the exchange would otherwise run twice.
    tagged = stage(tagged, "ranked_keys")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part", "inner")
            .select(*cols, (F.col("_off") + F.col("_local")).cast("long").alias(out)))
