"""Find passages of evaluation benchmarks in documents, verbatim or reworded.

A passage that holds most of an item's words also holds some of the item's
rarer words.  An index of those words finds every such passage, wherever it
begins.  The longest common subsequence of words, and the presence of the
item's rarest words where much was reworded, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.llm.tables import read
from trajlens.llm.words import Words, hash_words

_REACH = 3                 # length of a compared passage, in lengths of the item
_KEYS_HELD = 0.75          # share of an item's rarest words that a reworded passage holds


def _known(hashes: np.ndarray, vocabulary: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that the sorted vocabulary has, and their numbers in it."""
    at = np.flatnonzero(short[(hashes >> np.uint64(48)).astype(np.int64)])
    word = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
    same = vocabulary[word] == hashes[at]
    return at[same], word[same]


def _short(vocabulary: np.ndarray) -> np.ndarray:
    """Which values the first 16 bits of the vocabulary's hashes take."""
    short = np.zeros(1 << 16, bool)
    short[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
    return short


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of a sorted vocabulary of hashes occurs in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, short = np.zeros(len(shared.value), np.int64), _short(shared.value)
        for batch in batches:
            for words in hash_words(batch.column(0), fold_case=True):
                total += np.bincount(_known(words.hashes, shared.value, short)[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        found = (docs.select("text").mapInArrow(count, "word long, n long")
                 .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
        counts[found["word"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def _least(length: int, share: float) -> int:
    """The smallest number of an item's words that makes up a share of it."""
    return int(np.argmax(np.arange(length + 1) / length >= min(share, 1.0)))


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items, and which of them hold each of their rarer words."""

    items: list[list[int]]      # word hashes of each item
    keys: list[set[int]]        # the rarest of them
    ids: list[int]
    vocabulary: np.ndarray      # sorted hashes of the rarer words of all items
    short: np.ndarray           # 16 hash bits -> whether the vocabulary has such a word
    begin: np.ndarray           # word -> its first entry; entries pair a word with an item
    item: np.ndarray            # entry -> item
    times: np.ndarray           # entry -> how often the item has the word
    is_key: np.ndarray          # entry -> whether the word is among the item's rarest
    least: np.ndarray           # item -> how many of its rarer words a copy, a reworded passage and its keys need

    @classmethod
    def fit(cls, docs: DataFrame, benchmark: DataFrame, min_overlap: float, min_reworded: float) -> "ItemIndex":
        """Index the items by the words that are rare in the corpus; items without words are left out."""
        found = benchmark.where("item_id is not null and text is not null").select("item_id", "text").toPandas()
        ids, items = [], []
        for part in hash_words(pa.array(found["text"], pa.string()), fold_case=True):
            for i, (a, b) in enumerate(zip(part.offsets, part.offsets[1:])):
                if b > a:
                    ids.append(int(found["item_id"][part.first_row + i]))
                    items.append(part.hashes[a:b])
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
        counts = word_counts(docs, every)
        keys, entries, least = [], [], np.zeros((3, len(items)), np.int64)
        for i, h in enumerate(items):
            rarest = h[np.argsort(counts[np.searchsorted(every, h)], kind="stable")]
            keys.append(set(rarest[:max(1, len(h) // 4)].tolist()))
            # A copy may lack some words; with more rarer words than that, it has at least one of them.
            copy, reworded = _least(len(h), min_overlap), _least(len(h), min_reworded)
            rarer, times = np.unique(rarest[:max(len(h) // 2, len(h) - copy + 1)], return_counts=True)
            entries += [(w, i, n, w in keys[i]) for w, n in zip(rarer.tolist(), times.tolist())]
            least[:, i] = (times.sum() - (len(h) - copy), times.sum() - (len(h) - reworded),
                           np.ceil(_KEYS_HELD * len(keys[i])))
        entries.sort()
        word = np.array([e[0] for e in entries], np.uint64)
        vocabulary, begin = np.unique(word, return_index=True)
        item, times, is_key = (np.array([e[k] for e in entries], np.int64) for k in (1, 2, 3))
        return cls([h.tolist() for h in items], keys, ids, vocabulary, _short(vocabulary),
                   np.append(begin, len(word)), item, times, is_key, least)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit of an integer for each word of ``a``."""
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & where.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _candidates(index: ItemIndex, words: Words) -> Iterator[tuple[int, int, int]]:
    """Document, item and first word of every passage that holds enough of the item's rarer words.

    Passages are three items long and begin at every multiple of the item's
    length, so any stretch of up to twice its length lies in one of them.
    """
    at, word = _known(words.hashes, index.vocabulary, index.short)
    n = index.begin[word + 1] - index.begin[word]
    entry = np.repeat(index.begin[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
    at = np.repeat(at, n)
    first = words.offsets[np.searchsorted(words.offsets, at, "right") - 1]
    step = (at - first) // np.array([len(i) for i in index.items])[index.item[entry]]
    # A document has no more steps than words: its first word plus the step names a passage.
    total = len(words.hashes)
    held = np.unique(np.concatenate([(entry * total + first + step - back)[step >= back] for back in range(_REACH)]))
    entry, place = np.divmod(held, total)
    passage, group = np.unique(index.item[entry] * total + place, return_inverse=True)
    rarer = np.bincount(group, index.times[entry], len(passage))
    keys = np.bincount(group, index.is_key[entry], len(passage))
    item, place = np.divmod(passage, total)
    copy, reworded, least_keys = index.least[:, item]
    for i, p in zip(*(x[(rarer >= copy) | (rarer >= reworded) & (keys >= least_keys)].tolist() for x in (item, place))):
        doc = int(np.searchsorted(words.offsets, p, "right")) - 1
        yield doc, i, int(words.offsets[doc] + (p - words.offsets[doc]) * len(index.items[i]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_overlap: float = 0.8,
                       min_reworded: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``overlap``, one row for each pair.

    ``overlap`` is the share of the item's words that occur in the document's
    passage in the same order.  From ``min_overlap`` on it counts as a copy;
    from ``min_reworded`` on only if the passage also holds three quarters of
    the item's rarest words, which carry its answer.  A passage may be twice
    as long as the item.  Case and spacing do not matter.  Null and empty texts
    hold nothing; rows that share a ``doc_id`` are searched each and reported
    once; rows without one are not reported.

    The benchmark is a fixed evaluation set and is sent to every task; the
    documents are read in two passes and never shuffled.
    """
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    fitted = ItemIndex.fit(known, benchmark, min_overlap, min_reworded)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(fitted).values()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(*shared.value)
        for batch in batches:
            best: dict[tuple[int, int], float] = {}
            for words in hash_words(batch.column(1), fold_case=True):
                if len(words.hashes) and index.items:
                    _confirm(index, words, min_overlap, min_reworded, best)
            rows = [r for r, _ in best]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([index.ids[i] for _, i in best], pa.int64()),
                 pa.array(list(best.values()), pa.float64())], ["doc_id", "item_id", "overlap"])

    id_type = known.schema["doc_id"].dataType.simpleString()
    return (known.mapInArrow(search, f"doc_id {id_type}, item_id long, overlap double")
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap")))


def _confirm(index: ItemIndex, words: Words, min_overlap: float, min_reworded: float,
             best: dict[tuple[int, int], float]) -> None:
    """Check candidates word by word and keep the best overlap of each document and item."""
    for doc, which, at in _candidates(index, words):
        key, item, keys = (words.first_row + doc, which), index.items[which], index.keys[which]
        if best.get(key, 0) == 1:
            continue
        passage = words.hashes[at:min(at + _REACH * len(item), words.offsets[doc + 1])].tolist()
        overlap = common_subsequence(item, passage) / len(item)
        if overlap >= min_overlap or overlap >= min_reworded and len(keys & set(passage)) >= _KEYS_HELD * len(keys):
            best[key] = max(best.get(key, 0), overlap)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
