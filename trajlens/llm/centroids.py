"""Exact k-means over integer vectors that are stored as codes of their subvectors.

Vectors are encoded once, a chunk at a time: their dimensions are divided into
blocks, and each block keeps a dictionary of its distinct subvectors and one
code per vector.  This loses nothing.  In every round the squared distances of
each distinct subvector to each centroid are computed once per chunk, and a
vector's distance is the sum of those that its codes name.  The new centroids
come from how often each code occurs in each cluster.

All numbers are integers, so the result doesn't depend on the order or the
partitioning of the rows.  Chunks are independent: nothing is shuffled but one
sum per cluster and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.llm.tables import read
from trajlens.storage import stage

_BLOCK = pa.struct([("width", pa.int64()), ("subvectors", pa.list_(pa.int64())), ("codes", pa.binary())])
_LARGEST = 1 << 26      # components up to here have distances and sums that fit 64 bits, also over 2**36 vectors


def encode_blocks(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Divide the dimensions into blocks: for each its distinct subvectors and every vector's code.

    Blocks begin with one dimension.  Two neighbours are joined as long as the
    joined block has at most a quarter as many distinct subvectors as there
    are vectors, so vectors with much in common get few and wide blocks.
    """
    blocks = [np.unique(column, return_inverse=True) for column in vectors.T]
    blocks = [(values[:, None], codes) for values, codes in blocks]
    done = False
    while not done and len(blocks) > 1:
        done, joined = True, []
        for i in range(0, len(blocks), 2):
            if i + 1 < len(blocks):
                (left, a), (right, b) = blocks[i:i + 2]
                pairs, codes = np.unique(a * len(right) + b, return_inverse=True)
                if 4 * len(pairs) <= len(vectors):
                    joined.append((np.hstack([left[pairs // len(right)], right[pairs % len(right)]]), codes))
                    done = False
                    continue
            joined += blocks[i:i + 2]
        blocks = joined
    return blocks


def nearest_centroids(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each encoded vector's nearest centroid; the smaller number wins a tie."""
    total, at = np.zeros((len(blocks[0][1]), len(centroids)), np.int64), 0
    for subvectors, codes in blocks:
        part = centroids[:, at:at + subvectors.shape[1]]
        total += ((subvectors[:, None, :] - part) ** 2).sum(2)[codes]
        at += subvectors.shape[1]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(blocks: list[tuple[np.ndarray, np.ndarray]], cluster: np.ndarray, k: int) -> np.ndarray:
    """Sum of the encoded vectors of each of the ``k`` clusters."""
    sums = []
    for subvectors, codes in blocks:
        seen = np.bincount(cluster * len(subvectors) + codes, minlength=k * len(subvectors))
        sums.append(seen.reshape(k, -1) @ subvectors)
    return np.hstack(sums)


def _pack(blocks: list[tuple[np.ndarray, np.ndarray]]) -> list[dict]:
    """Blocks as stored: dictionaries as flat lists of numbers, codes in as few bytes as their number needs."""
    return [{"width": s.shape[1], "subvectors": s.ravel().tolist(), "codes": c.astype(np.min_scalar_type(len(s))).tobytes()}
            for s, c in blocks]


def _unpack(blocks: list[dict]) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for b in blocks:
        s = np.array(b["subvectors"], np.int64).reshape(-1, b["width"])
        out.append((s, np.frombuffer(b["codes"], np.min_scalar_type(len(s))).astype(np.int64)))
    return out


def cluster(vectors: DataFrame, first: DataFrame, rounds: int = 10, chunk: int = 1 << 14) -> tuple[DataFrame, np.ndarray]:
    """Assign integer ``vector`` arrays of one length to the nearest of a few centroids.

    The rows of ``first`` (column ``vector``, in order) are the centroids to
    begin with.  In each round all vectors go to the nearest centroid by
    squared distance, the smaller number in a tie, and every centroid with
    vectors becomes their mean, rounded down in each component.  After the last
    round the vectors are assigned once more.

    Returns the table ``id, cluster, distance`` with one row per input row, and
    the final centroids.  Repeated rows and ids count each time.  An empty
    table gives an empty result.  A component beyond 2**26 is an error, as
    sums of squares would no longer be exact.
    """
    spark = vectors.sparkSession
    centroids = np.array([r["vector"] for r in first.collect()], np.int64)
    id_type = vectors.schema["id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"id {id_type}, cluster int, distance long"), centroids
    k, width = centroids.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, chunk):
                part = batch.slice(at, chunk)
                numbers = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                if np.abs(numbers).max() > _LARGEST:
                    raise ValueError(f"vector component beyond {_LARGEST}")
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, part.num_rows], part["id"]), pa.array([_pack(encode_blocks(numbers))], pa.list_(_BLOCK))],
                    ["ids", "blocks"])
    block = "struct<width: long, subvectors: array<long>, codes: binary>"
    encoded = stage(vectors.select("id", "vector").mapInArrow(encode, f"ids array<{id_type}>, blocks array<{block}>"),
                    "encoded_vectors")

    def sums(centroids: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
            for batch in batches:
                for row in batch["blocks"]:
                    blocks = _unpack(row.as_py())
                    near, _ = nearest_centroids(blocks, centroids)
                    total += cluster_sums(blocks, near, k)
                    n += np.bincount(near, minlength=k)
            cells = np.column_stack([total, n]).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "total"])
        return encoded.select("blocks").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))

    for _ in range(rounds):
        cells = np.zeros(k * (width + 1), np.int64)
        for r in sums(centroids).collect():         # a number per cluster and dimension
            cells[r["cell"]] = r["total"]
        cells = cells.reshape(k, width + 1)
        n = cells[:, width:]
        moved = np.where(n > 0, cells[:, :width] // np.maximum(n, 1), centroids)
        if (moved == centroids).all():              # further rounds would change nothing
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                near, distance = nearest_centroids(_unpack(batch["blocks"][i].as_py()), centroids)
                yield pa.RecordBatch.from_arrays([batch["ids"].slice(i, 1).flatten(), pa.array(near.astype(np.int32)),
                                                  pa.array(distance)], ["id", "cluster", "distance"])
    return stage(encoded.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters"), centroids


def quantized(vector: Column, steps: int = 1024) -> Column:
    """Components as whole numbers of steps, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 8, width: int = 64) -> DataFrame:
    """Ten rounds of k-means over all embeddings of ``width`` finite components, in steps of 1/1024.

    The first centroids are the ``k`` vectors whose ids have the smallest
    checksums.  Each row tells the vector's cluster and squared distance, the
    sums of the distances over its cluster and over all, and its centroid's checksum.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read(spark, data_dir, "embeddings").where((F.size(v) == width) & finite)
               .select(F.col("vec_id").alias("id"), quantized(v).alias("vector")))
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    found, centroids = cluster(vectors, vectors.orderBy(F.asc_nulls_last(drawn), "vector").limit(k))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    named = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return (found.join(F.broadcast(named), "cluster")       # a row per cluster
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia",
                    sums.agg(F.sum("cluster_inertia")).scalar().alias("inertia"), "centroid_sha256"))
