"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into blocks.  Two fingerprints that differ in few bits
agree on most blocks, so close pairs meet when fingerprints are joined on
every choice of blocks that must agree; their distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.llm.components import connected_components
from trajlens.llm.tables import read
from trajlens.storage import stage

_SPARE_BLOCKS = 3


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash over the text's word shingles, ASCII case folded; without words it is zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    h = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(h), 1 << 14):
        bits = np.unpackbits(h[part:part + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(h), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the text's fingerprint as a signed 64-bit number; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t or "", shingle) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             ["doc_id", *keep, "fingerprint"])
    kept = docs.select("text", "doc_id", *keep)
    return kept.mapInArrow(run, kept.drop("text").schema.add("fingerprint", "long"))


def block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of blocks to agree on: pairs within ``max_bits`` agree under one of them at least."""
    edges = np.linspace(0, 64, max_bits + _SPARE_BLOCKS + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, _SPARE_BLOCKS)]


def _forest(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is within ``max_bits``, at most one fewer than there are nodes."""
    group = np.arange(len(prints))
    for i in range(1, len(prints)):
        near = np.bitwise_count(prints[:i] ^ prints[i]) <= max_bits
        for other in np.unique(group[:i][near]):
            yield int(nodes[i]), int(nodes[other])
            group[:i + 1][group[:i + 1] == other] = i


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``-``b`` between nodes whose distinct fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has ``node`` and ``fingerprint``.  The fingerprints that agree
    on a choice of blocks lie together in a sorted partition; each such run
    gives links that keep its close fingerprints connected, never all its
    pairs.
    """
    def signed(m: int) -> int:
        return m - (1 << 64) if m >> 63 else m
    masks = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key"))
                      for i, m in enumerate(block_masks(max_bits))))
    dealt = (prints.select("node", "fingerprint", F.inline(masks))
             .repartition("choice", "key").sortWithinPartitions("choice", "key", "fingerprint")
             .select("choice", "key", "node", "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            new_run = np.flatnonzero((np.diff(rows[:2], axis=1) != 0).any(0)) + 1
            whole = new_run[-1] if len(new_run) else 0       # the last run may go on in the next batch
            yield _run_links(rows[:, :whole], max_bits)
            rest = rows[:, whole:]
        yield _run_links(rest, max_bits)
    return dealt.mapInArrow(link, "a long, b long").distinct()


def _run_links(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of rows that have the same choice of blocks and the same key."""
    choice_key, nodes, prints = rows[:2], rows[2], rows[3].view(np.uint64)
    begin = np.concatenate([[0], np.flatnonzero((np.diff(choice_key, axis=1) != 0).any(0)) + 1, [rows.shape[1]]])
    crowded = np.flatnonzero(np.diff(begin) > 1)
    links = [l for i in crowded for l in _forest(prints[begin[i]:begin[i + 1]], nodes[begin[i]:begin[i + 1]], max_bits)]
    return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()),
                                       "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``fingerprint``, ``component_id``, and the columns ``keep``.

    Documents are in one group when a chain of fingerprints at most
    ``max_bits`` apart joins them; ``component_id`` is the smallest ``doc_id``
    of the group.  Documents with equal fingerprints are represented by one of
    them while links are sought, so copies cost nothing.  Texts without words,
    null texts among them, share fingerprint zero.  Rows without a ``doc_id``
    get the group of their fingerprint.
    """
    prints = stage(add_fingerprints(docs, shingle, keep), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(close_links(distinct.where(F.col("node").isNotNull()), max_bits))
    labelled = (distinct.join(groups, "node", "left")
                .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id", *keep)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    found = near_duplicate_groups(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
