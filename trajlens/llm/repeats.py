"""Remove passages that repeat word for word, within a document or across documents.

Each document is cut into non-overlapping blocks of words, and the blocks are
indexed in two Bloom filters.  Every rolling window of a block's length probes
the index; a hit is extended to the passage windows around it.  Only windows
with a hit are shuffled, to confirm them exactly and to find where each was
first.  Confirmed windows that overlap make up the maximal repeats.

A passage window of 2 x block - 1 words or more holds one whole block wherever
it begins, so no repeat escapes the probes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajlens.llm import filters
from trajlens.llm.tables import read
from trajlens.llm.words import Words, hash_words, inside, window_hashes

_WINDOWS = "first_hash long, second_hash long, doc_id {id}, start long, end long"


def _block_hashes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all rolling windows of a block's length, which lie in one document, and which are index blocks."""
    h = window_hashes(words.hashes, block)
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], words.counts)
    return h, inside(words.offsets, block, len(h)), place[:len(h)] % block == 0


def _later_copies(h: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have an equal window in a smaller document or earlier in the same one."""
    order = np.lexsort((start, doc, h))
    new = np.concatenate([[True], np.diff(h[order]) != 0])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.zeros(len(h), bool)
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


def drop_repeated_passages(docs: DataFrame, window: int = 20, log2_bits: int = 28) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one; windows are judged on the given texts, not on what is left.
    Returns ``doc_id``, ``text`` (kept words joined by single spaces),
    ``n_words`` and ``n_removed``.  Null texts count as empty.  Rows that share
    a ``doc_id`` are judged as one place, and rows without one keep all words.
    ``log2_bits`` sizes each filter (2**28 bits are 32 MB); a smaller one only
    shuffles more windows.
    """
    block = (window + 1) // 2
    texts = docs.select("doc_id", "text")
    known = texts.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1)):
                h, whole, aligned = _block_hashes(words, block)
                yield pa.RecordBatch.from_arrays([pa.array(h[whole & aligned].view(np.int64))], ["block"])

    shared = filters.build(known.mapInArrow(index, "block long"), log2_bits).share(docs.sparkSession)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = filters.SeenFilters(*shared.value)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in hash_words(batch.column(1)):
                h, whole, aligned = _block_hashes(words, block)
                # A block always finds itself, so it must have been seen twice.
                hit = whole & np.where(aligned, seen.repeated(h), seen.seen(h))
                yield from _suspects(words, ids, hit, window, block, batch.schema.field(0).type)

    windows = known.mapInArrow(probe, _WINDOWS.format(id=id_type))
    earlier = Window.partitionBy("first_hash", "second_hash").orderBy("doc_id", "start")
    # Rank, not row number: windows at one place are not copies of each other.
    repeats = (windows.withColumn("_rank", F.rank().over(earlier))
               .where((F.col("_rank") > 1) | F.col("end").isNotNull())
               .select("doc_id", F.col("start") * F.lit(1 << 32) + F.coalesce("end", F.col("start") + window)))
    spans = repeats.toDF("_id", "_span").groupBy("_id").agg(F.collect_list("_span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if spans.is_valid:
                    packed = spans.values.to_numpy()
                    size = int((packed & 0xFFFFFFFF).max()) + 1
                    edge = np.zeros(max(size, len(words)), np.int64)
                    np.add.at(edge, packed >> 32, 1)
                    edge[:size] -= np.bincount(packed & 0xFFFFFFFF, minlength=size)
                    gone = np.cumsum(edge) > 0
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(n_words),
                                              pa.array(n_removed)], ["doc_id", "text", "n_words", "n_removed"])

    return (texts.join(spans, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {id_type}, text string, n_words long, n_removed long"))


def _suspects(words: Words, ids: np.ndarray, hit: np.ndarray, window: int, block: int,
              id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Passage windows that hold a hit.

    Windows repeated within these documents need no shuffle: all but the
    first are sent as finished ranges, so a passage that a great many
    documents share arrives once per batch.
    """
    first = window_hashes(words.hashes, window)
    hits = np.concatenate([[0], np.cumsum(hit)])
    reach = window - block + 1
    held = hits[reach:reach + len(first)] - hits[:len(first)] > 0
    at = np.flatnonzero(held & inside(words.offsets, window, len(first)))
    if not len(at):
        return
    row = words.rows()[at]
    doc, start = ids[row], at - words.offsets[row - words.first_row]
    again = _later_copies(first[at], doc, start)
    lone = ~again
    second = window_hashes(words.hashes, window, seed=1)[at[lone]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(first[at[lone]].view(np.int64)), pa.array(second.view(np.int64)), pa.array(doc[lone], id_type),
         pa.array(start[lone]), pa.nulls(int(lone.sum()), pa.int64())],
        ["first_hash", "second_hash", "doc_id", "start", "end"])
    if again.any():
        row, start, h = row[again], start[again], first[at[again]]
        begin = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(start) != 1)]))
        last = np.append(begin[1:], len(row)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(h[begin].view(np.int64)), pa.array(row[begin].astype(np.int64)), pa.array(ids[row[begin]], id_type),
             pa.array(start[begin]), pa.array(start[last] + window)],
            ["first_hash", "second_hash", "doc_id", "start", "end"])


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many were removed as repeated passages, and a digest of what is left."""
    return drop_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
