"""Choose training documents that resemble good text, by importance resampling.

Two models of hashed word n-grams are counted: one over texts labelled good,
one over all raw text.  A document's weight is the ratio of its probability
under the two; Gumbel noise on the log weights and a top-k make the choice a
sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.llm.tables import read
from trajlens.llm.words import Words, hash_words, inside, window_hashes
from trajlens.operators.ranking import dense_rank
from trajlens.storage import stage

_LOG2_BUCKETS = 18


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a batch's words and word pairs, and the row of each."""
    pairs = window_hashes(words.hashes, 2)
    whole = np.flatnonzero(inside(words.offsets, 2, len(pairs)))
    rows = words.rows()
    shift = np.uint64(64 - _LOG2_BUCKETS)
    buckets = np.concatenate([words.hashes, pairs[whole]]) >> shift
    return buckets.astype(np.int64), np.concatenate([rows, rows[whole]])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in a ``text`` column; the result has 2**18 entries at any scale."""
    size = 1 << _LOG2_BUCKETS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for words in hash_words(batch.column(0)):
                total += np.bincount(_ngrams(words)[0], minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(size, np.int64)
    found = summed.toPandas()
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray, prior: float = 1e4) -> np.ndarray:
    """Log of target over raw probability of each bucket.

    The raw model smooths the target model with the weight of ``prior``
    n-grams, so buckets that the target text never shows stay near the raw
    model until there is enough target text to tell.
    """
    p_raw = (raw + 1.0) / (raw.sum() + len(raw))
    return np.log((target + prior * p_raw) / (target.sum() + prior)) - np.log(p_raw)


def importance_weights(docs: DataFrame, ratios: np.ndarray, sharpness: float) -> DataFrame:
    """Log weight per document: mean log ratio of its n-grams times ``sharpness``.

    The mean, not the sum, so that the length of a document does not decide.
    Texts without words weigh 0, the weight of average raw text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    rows = docs.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for words in hash_words(batch.column(1)):
                buckets, row = _ngrams(words)
                total += np.bincount(row, shared.value[buckets], batch.num_rows)
                n += np.bincount(row, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sharpness * total / np.maximum(n, 1))],
                                             ["doc_id", "log_weight"])
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, log_weight double")


def resample(docs: DataFrame, target: DataFrame, keep: float = 0.8, sharpness: float = 20.0,
             seed: int = 7) -> DataFrame:
    """Sample the share ``keep`` of the documents towards the target text: ``doc_id``, ``log_weight``.

    ``target`` has a ``text`` column of good examples.  The noise depends on
    ``doc_id`` and ``seed``, so a rerun chooses the same documents.  Rows that
    share a ``doc_id`` count as one document with the mean of their weights;
    rows without one take no part.  An empty corpus gives an empty sample.
    """
    ratios = log_ratios(ngram_counts(target), ngram_counts(docs))
    weights = importance_weights(docs.where(F.col("doc_id").isNotNull()), ratios, sharpness)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    noisy = stage(weights.groupBy("doc_id").agg(F.avg("log_weight").alias("log_weight"))
                  .withColumn("_order", -(F.col("log_weight") - F.log(-F.log(uniform)))), "resampling_weights")
    chosen = round(keep * noisy.count())
    return dense_rank(noisy, ["_order", "doc_id"], "_rank").where(F.col("_rank") < chosen).select("doc_id", "log_weight")


def quality_sample(spark: SparkSession, data_dir: str, max_labelled: int = 20_000) -> DataFrame:
    """Four fifths of all documents, sampled towards those labelled as good quality.

    The target model is counted over at most ``max_labelled`` good documents,
    chosen by a hash of ``doc_id``: so few ids are broadcast, and no text is
    shuffled.  The raw model is counted over all documents.
    """
    docs = read(spark, data_dir, "documents")
    good = (read(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    return resample(docs, docs.join(F.broadcast(good), "doc_id", "left_semi"))
