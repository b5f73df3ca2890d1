"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table hashes a vector by a few random projections cut into steps.  A
query visits its own bucket and then the buckets next to it in the order in
which they are likeliest to hold a neighbour, judged by how close the query
lies to the steps' edges.  What the tables find is merged and ranked by the
exact inner product.

The largest inner product is not a distance.  Stored vectors therefore get one
more coordinate that brings all to the same length; for those, the nearest is
the one with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajlens.llm.tables import read
from trajlens.storage import stage

_BLOCK = 4096
_AT_ONCE = 64      # queries of a block whose scores are held at once


@dataclass(frozen=True)
class Hashing:
    """Parameters of the index: tables, projections in each, step width for vectors of length 1, probes per table."""

    tables: int = 8
    projections: int = 3
    width: float = 1.5
    probes: int = 5
    seed: int = 11

    def draw(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return (rng.standard_normal((self.tables * self.projections, dims)),
                rng.uniform(0, self.width, self.tables * self.projections))


def _buckets(vectors: np.ndarray, hashing: Hashing, probes: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each table, the buckets of each vector, likeliest first; the first is its own."""
    slopes, shifts = hashing.draw(vectors.shape[1])
    place = (vectors @ slopes.T + shifts) / hashing.width
    k = hashing.projections
    moves = np.array(list(product((0, -1, 1), repeat=k)))
    codes = np.random.default_rng(hashing.seed + 1).integers(1, 1 << 62, k) | 1
    for table in range(hashing.tables):
        at = place[:, table * k:(table + 1) * k]
        step = np.floor(at)
        below = (at - step)[:, None, :]
        # A neighbour's projection differs by a normal variate: the nearer the edge, the likelier the next step.
        cost = np.where(moves == 0, 0, np.where(moves < 0, below, 1 - below) ** 2).sum(-1)
        order = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        yield table, ((step[:, None, :].astype(np.int64) + moves[order]) * codes).sum(-1)


def _hashed(vectors: DataFrame, hashing: Hashing, longest: float, query: bool) -> DataFrame:
    """Add ``buckets``: the vector's bucket in each table after the other, for queries one per probe."""
    @F.pandas_udf("array<long>")
    def buckets(part: pd.Series) -> pd.Series:
        unit = np.stack(part).astype(float) / longest
        rest = np.zeros(len(unit)) if query else np.sqrt(np.maximum(0, 1 - (unit ** 2).sum(1)))
        if query:
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        found = _buckets(np.column_stack([unit, rest]), hashing, hashing.probes if query else 1)
        return pd.Series(list(np.concatenate([at for _, at in found], axis=1)))
    return vectors.withColumn("buckets", buckets("vector"))


def _by_bucket(side: DataFrame, per_table: int) -> DataFrame:
    """Rows ``tbl``, ``bucket``, ``id``, ``vector``: one per entry of ``buckets``, which has ``per_table`` of each table."""
    each = side.select("id", "vector", F.posexplode("buckets").alias("at", "bucket"))
    return each.select(F.floor(F.col("at") / per_table).cast("int").alias("tbl"), "bucket", "id", "vector")


def _nearest(k: int):
    """Exact inner products of a block of queries with a block of stored vectors, the best ``k`` of each query.

    A matrix product finds the few vectors that can be among the best.  Its
    last digits depend on the block's shape, so those few are scored again.
    """
    def run(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stored = stored.sort_values("id")
        ids, x = stored["id"].to_numpy(), np.stack(stored["vector"]).astype(float)
        asked, q = queries["id"].to_numpy(), np.stack(queries["vector"]).astype(float)
        # More than the rounding errors of two sums of products can differ.
        slack = 4 * x.shape[1] * np.finfo(float).eps * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
        slack += np.finfo(float).tiny
        near, scores = [], []
        for start in range(0, len(q), _AT_ONCE):
            some = slice(start, start + _AT_ONCE)
            own = asked[some, None] == ids
            rough = np.where(own, -np.inf, q[some] @ x.T)
            least = np.partition(rough, -k, axis=1)[:, -k] - slack[some] if len(ids) > k else np.full(len(rough), -np.inf)
            for vector, likely in zip(q[some], ~own & ~(rough < least[:, None])):     # keeps what overflowed, too
                at = np.flatnonzero(likely)
                score = (x[at] * vector).sum(1)
                best = np.argsort(-score, kind="stable")[:k]
                best = best[score[best] > -np.inf]
                near.append(ids[at[best]])
                scores.append(score[best])
        return pd.DataFrame({"query_id": np.repeat(asked, [len(n) for n in near]), "vec_id": np.concatenate(near),
                             "score": np.concatenate(scores)})
    return run


def _search(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each query among the stored vectors of its buckets.

    A bucket may hold any share of all vectors.  Both sides of a bucket are
    cut into blocks of about 4,096 rows, and each pair of blocks is one group.
    """
    key = ["tbl", "bucket"]
    blocks = lambda side, name: side.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias(name))
    # Projections of vectors of length 1 fall into a fixed range of steps, so the buckets don't grow in number with the vectors.
    sizes = F.broadcast(blocks(queries, "q_blocks").join(blocks(stored, "s_blocks"), key))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own[0])
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[0])
        return side.join(sizes, key).select(*key, "id", "vector", mine, each)

    group = [*key, "q", "s"]
    pairs = dealt(queries, "q_blocks", "s_blocks").groupBy(*group).cogroup(
        dealt(stored, "s_blocks", "q_blocks").groupBy(*group))
    return pairs.applyInPandas(_nearest(k), "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, hashing: Hashing = Hashing()) -> DataFrame:
    """The ``k`` stored vectors with the largest inner product found for each query.

    Both tables have ``id`` and ``vector``.  A query is not its own neighbour.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties
    going to the smaller id.  Vectors that are null, all zero or hold a null or
    non-finite number take no part.  Of equal stored vectors only the ``k + 1``
    smallest ids can be among the results, and only those are indexed.  A
    query for which the tables find fewer than ``k`` is compared with all
    stored vectors.
    """
    def usable(side: DataFrame) -> DataFrame:
        v = F.col("vector")
        if dict(side.dtypes)["vector"] != "array<float>":       # these stay as they are: half the data to shuffle
            v = v.cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return side.select(F.col("id").cast("long").alias("id"), v.alias("vector")).where(
            F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0))

    kept = usable(vectors)
    norm = F.sqrt(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x))
    longest = kept.agg(F.max(norm)).first()[0] or 1.0
    same = Window.partitionBy("vector").orderBy("id")
    kept = kept.distinct().withColumn("_nth", F.row_number().over(same)).where(F.col("_nth") <= k + 1).drop("_nth")
    # Stored with their buckets, which are counted before the vectors are dealt out by them.
    stored = stage(_hashed(kept, hashing, longest, False), "indexed_vectors")
    asked = stage(_hashed(usable(queries).distinct(), hashing, longest, True), "query_vectors")

    found = _search(_by_bucket(asked, hashing.probes), _by_bucket(stored, 1), k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda rows: rows.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    merged = stage(ranked(found), "found_neighbours")
    served = merged.groupBy("query_id").count().where(F.col("count") == k)
    short = asked.join(served, asked["id"] == served["query_id"], "left_anti")
    everywhere = lambda side: side.select(F.lit(0).alias("tbl"), F.lit(0).cast("long").alias("bucket"), "id", "vector")
    exact = ranked(_search(everywhere(short), everywhere(stored), k))
    return (merged.join(served, "query_id", "left_semi").unionByName(exact)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 20 == 0))
