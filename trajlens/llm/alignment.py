"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text can be cut for both, and such cuts divide it into groups of
tokens that cover the same bytes.

A stretch of text yields a *fragment*: its tokens in order, each marked if it
ends a group.  What lies before a stretch is unknown, so its first group is
open at the front, and the tokens after its last mark are open at the end.
Two neighbouring fragments compose by putting one after the other, which closes
the open end of the first with the open front of the second.  This is
associative, with the fragment without tokens as neutral element.  So very long
texts are divided into byte ranges that separate tasks tokenize, and their
fragments are composed as a tree.

A byte range may begin inside a word.  Its task then tokenizes that word as a
whole and keeps the tokens that end in its range.  A word here runs up to a
space after a non-blank character: neither tokenizer joins text across it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trajlens.llm.tables import read
from trajlens.storage import stage

# How a byte-level tokenizer divides a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_GAP = re.compile(r"\s{100000}")
_WORD = re.compile(r"\s+(?:\S++(?:[^\S ]\s*+)?+)*+")
_CHUNK = 1 << 20                # bytes of text handled at once
_TOKENS = 1 << 18               # and tokens, which take more room
_FAN_IN = 8
_ID_BITS = 20                   # token ids are smaller than this power of two


@dataclass
class Ragged:
    """Lists of numbers, one after the other: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Ragged:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        values = np.concatenate([np.zeros(0, np.int32), *[np.array(part, np.int32) for part in lists]])
        return cls(values, np.concatenate([[0], np.cumsum(sizes)]))

    @classmethod
    def column(cls, lists: pa.ListArray) -> Ragged:
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]], offsets - offsets[0])

    def rows(self) -> np.ndarray:
        """The list that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def byte_level_vocabulary(tokenizer: str) -> dict[bytes, int]:
    """The bytes and id of every token in the JSON text of a byte-level tokenizer, without special tokens.

    Such a file spells each byte as one character: bytes with a visible
    Latin-1 character as that one, the others in order from U+0100.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    parsed = json.loads(tokenizer)
    special = {t["content"] for t in parsed["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}


class Tokenizers:
    """Both tokenizers, and how many bytes each token stands for."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        vocabulary = byte_level_vocabulary(byte_bpe)    # ids grow in the order of the merges, as ranks do
        self.a = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.file = byte_bpe
        name = self.b.id_to_piece
        self.b_bytes = [bytes([int(name(i)[3:5], 16)]) if self.b.is_byte(i) else name(i).replace("▁", " ").encode()
                        for i in range(self.b.vocab_size())]
        self.b_size = np.fromiter(map(len, self.b_bytes), np.int64)
        self.a_size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_size[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _encode(self, text: str) -> list[int]:
        if len(text) < 100_000 or not _LONG_GAP.search(text):
            return self.a.encode_ordinary(text)
        slower = tokenizers.Tokenizer.from_str(self.file)       # the other library can't split such a text
        slower.encode_special_tokens = True
        return slower.encode(text, add_special_tokens=False).ids

    def fragments(self, texts: list[str], begin: np.ndarray, end: np.ndarray) -> list[pa.Array]:
        """One fragment per text, from the tokens that end after its byte ``begin`` and not after ``end``.

        A text begins with a space, or is empty.
        """
        a = [self._encode(t) for t in texts]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)        # it puts the space in front itself
        ok, length = np.ones(len(texts), bool), np.zeros(len(texts), np.int64)
        for i, t in enumerate(texts):
            raw = t.encode()
            # A byte-level tokenizer gives back every text, a piece tokenizer changes some.
            if raw and b"".join([self.b_bytes[x] for x in b[i]]) == raw:
                length[i] = len(raw)
            else:
                ok[i], a[i], b[i] = not raw, [], []
        first_byte = np.cumsum(length) - length

        def tokens(found: Ragged, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ends, rows = np.cumsum(size[found.values]), found.rows()
            inside = ends - first_byte[rows]
            keep = (inside > begin[rows]) & (inside <= end[rows])
            return found.values[keep], ends[keep], rows[keep]
        a, a_end, a_row = tokens(Ragged.of(a), self.a_size)
        b, b_end, b_row = tokens(Ragged.of(b), self.b_size)

        at = np.searchsorted(b_end, a_end)
        cut = np.flatnonzero(at < len(b_end))
        cut = cut[b_end[at[cut]] == a_end[cut]]         # both tokenizers have a token that ends here
        out = [pa.array(ok)]
        for ids, rows, last in ((a, a_row, cut), (b, b_row, at[cut])):
            marked = 2 * ids
            marked[last] += 1
            out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32()), pa.array(marked)))
        return out


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Divide a text at multiples of ``size`` bytes: the words each range touches, and where in them it begins and ends.

    A multiple inside a word longer than ``size`` is left out, so that no word
    is tokenized more than three times.
    """
    words = _WORD.findall(text)
    length = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
    ends = np.cumsum(length)
    cuts = np.arange(size, ends[-1], size)
    cuts = np.concatenate([[0], cuts[length[np.searchsorted(ends, cuts)] <= size], ends[-1:]])
    for begin, end in zip(cuts[:-1], cuts[1:]):
        first, last = np.searchsorted(ends, begin, "right"), np.searchsorted(ends, end)
        skipped = ends[first] - length[first]
        yield "".join(words[first:last + 1]), int(begin - skipped), int(end - skipped)


@contextmanager
def _small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python fewer rows at once: rows with whole texts or their tokens are wide, and a batch is held in full."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def compose(fragments: DataFrame) -> DataFrame:
    """One fragment per ``row`` from those of its pieces, eight neighbours at a time."""
    def joined(c: str) -> Column:
        return F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece", c))), lambda x: x[c])).alias(c)
    last = fragments.agg(F.max("piece")).first()[0] or 0
    while last > 0:
        fragments = stage(fragments.groupBy("row", F.floor(F.col("piece") / _FAN_IN).cast("int").alias("to")).agg(
            F.first("doc_id").alias("doc_id"), F.every("ok").alias("ok"), joined("a"), joined("b"))
            .select("row", "doc_id", F.col("to").alias("piece"), "ok", "a", "b"), "token_fragments")
        last //= _FAN_IN
    return fragments


def align(docs: DataFrame, byte_bpe: str, pieces: str, range_bytes: int = 1 << 16) -> DataFrame:
    """Tokenize every ``text`` with both tokenizers and group the tokens that cover the same bytes.

    ``byte_bpe`` is the file of a byte-level tokenizer, which gets the text
    with a space in front; ``pieces`` that of a piece tokenizer, which puts
    the space there itself.  Names of special tokens inside texts are plain text.

    Returns one row per input row: ``row`` (a unique number), ``doc_id``, and
    each tokenizer's tokens in order, ``a`` and ``b``: the id times two, plus
    one if the token ends a group.  ``groups`` spells them out.  A null or empty text has empty
    arrays, and so has one that a tokenizer doesn't give back byte for byte.
    Rows that share a ``doc_id`` stay apart, and other columns are not used.
    Texts longer than ``range_bytes`` are tokenized in ranges by several tasks.
    """
    with open(byte_bpe, encoding="utf-8") as a, open(pieces, "rb") as b:
        # Two files of fixed size.  A worker keeps its copy from task to task, and in it what it has loaded.
        shared = docs.sparkSession.sparkContext.broadcast({"files": (a.read(), b.read())})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "ready" not in shared.value:
            shared.value["ready"] = Tokenizers(*shared.value["files"])
        for batch in batches:
            for part in _parts(batch, pc.binary_length(batch["text"]), _CHUNK):
                found = shared.value["ready"].fragments([t or "" for t in part["text"].to_pylist()],
                                                        part["begin"].to_numpy(), part["end"].to_numpy())
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], part["piece"], *found],
                                                 ["row", "doc_id", "piece", "ok", "a", "b"])

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                for n, (words, begin, end) in enumerate(byte_ranges(one["text"][0].as_py(), range_bytes)):
                    yield pa.RecordBatch.from_arrays(
                        [one["row"], one["doc_id"], pa.array([n], pa.int32()), pa.array([words]), pa.array([begin]), pa.array([end])],
                        ["row", "doc_id", "piece", "text", "begin", "end"])

    key = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int"
    texts = docs.select("doc_id", F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    # Odd numbers for long texts: the two branches need not number the rows alike.
    rows = texts.withColumn("row", 2 * F.monotonically_increasing_id() + is_long.cast("int"))
    whole = rows.where(~is_long).select("row", "doc_id", F.lit(0).alias("piece"), "text", F.lit(0).cast("long").alias("begin"),
                                        F.lit(1 << 62).alias("end"))
    ranges = rows.where(is_long).mapInArrow(divide, f"{key}, text string, begin long, end long").repartition("row", "piece")
    fragment = f"{key}, ok boolean, a array<int>, b array<int>"
    spark = docs.sparkSession
    with _small_batches(spark):
        fragments = stage(ranges.mapInArrow(tokenize, fragment), "token_fragments")
    composed = compose(fragments)
    both = whole.mapInArrow(tokenize, fragment).unionByName(composed)
    tokens = lambda c: F.when(F.col("ok"), F.col(c)).otherwise(F.array().cast("array<int>")).alias(c)
    with _small_batches(spark):
        return stage(both.select("row", "doc_id", tokens("a"), tokens("b")), "aligned_tokens")


def _parts(batch: pa.RecordBatch, size: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Divide a batch into runs of rows whose sizes add up to ``most`` at most, or single rows."""
    total = np.cumsum(pc.fill_null(size, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def _grouped(part: pa.RecordBatch) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The row of each group, and for both tokenizers all ids and where in them each group ends."""
    both = [Ragged.column(part[c]) for c in ("a", "b")]
    ends = [np.flatnonzero(tokens.values & 1) + 1 for tokens in both]
    return both[0].rows()[ends[0] - 1], [(tokens.values >> 1, end) for tokens, end in zip(both, ends)]


def _listed(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


def groups(aligned: DataFrame) -> DataFrame:
    """``row, groups``: in order, the ids ``a`` and ``b`` that cover the same bytes."""
    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, pc.list_value_length(batch["a"]), _TOKENS):
                row, both = _grouped(part)
                found = pa.StructArray.from_arrays([_listed(pa.array(ids), ends) for ids, ends in both], ["a", "b"])
                last = np.searchsorted(row, np.arange(part.num_rows), "right")
                yield pa.RecordBatch.from_arrays([part["row"], _listed(found, last)], ["row", "groups"])
    return aligned.select("row", "a", "b").mapInArrow(
        spell_out, "row long, groups array<struct<a: array<int>, b: array<int>>>")


def _links(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked id pairs of each row, each once, and how often: place of the row, pair, times."""
    row, ((a, a_end), (b, b_end)) = _grouped(part)
    na, nb = np.diff(a_end, prepend=0), np.diff(b_end, prepend=0)
    n = na * nb
    group = np.repeat(np.arange(len(n)), n)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
    left = a[(a_end - na)[group] + nth // nb[group]].astype(np.int64)
    right = b[(b_end - nb)[group] + nth % nb[group]]
    keys, times = np.unique(row[group] << 2 * _ID_BITS | left << _ID_BITS | right, return_counts=True)
    return keys >> 2 * _ID_BITS, keys & (1 << 2 * _ID_BITS) - 1, times


def count_links(aligned: DataFrame) -> DataFrame:
    """In how many rows of ``align`` each pair of token ids is linked, that is, shares a group.

    Columns ``pair`` (the first id times 2**20 plus the second), ``documents``
    and ``best``: whether no other pair with the same first id is in more rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, pc.list_value_length(batch["a"]), _TOKENS):
                pairs, n = np.unique(_links(part)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])
    counts = (aligned.select("a", "b").mapInArrow(count, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("documents")))
    # A first id has at most as many pairs as the second tokenizer has tokens.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", _ID_BITS)))
    return counts.withColumn("best", F.col("documents") == most)


def _groups_text(part: pa.RecordBatch) -> pa.Array:
    """Each row's groups as ``a1,a2|b1;a3|b2``."""
    row, both = _grouped(part)
    a, b = (pc.binary_join(_listed(pc.cast(pa.array(ids), pa.string()), ends), ",") for ids, ends in both)
    last = np.searchsorted(row, np.arange(part.num_rows), "right")
    return pc.binary_join(_listed(pc.binary_join_element_wise(a, b, "|"), last), ";")


def link_scores(aligned: DataFrame, counts: DataFrame, slice_pairs: int = 2_000_000) -> DataFrame:
    """Judge each aligned row by how common its links are in the corpus.

    Per row of ``aligned``: ``n_links``, ``n_best`` (links that are the best of
    their first id in ``counts``), ``count_sum`` (the documents of each link,
    summed) and ``groups_sha256`` (of the groups written as ``a1,a2|b1;a3|b2``;
    empty without tokens).  The counts are looked up in slices of about
    ``slice_pairs`` pairs, with a pass over the rows for each, so what a worker
    holds does not grow with the corpus.
    """
    spark = aligned.sparkSession
    with _small_batches(spark):
        counts = stage(counts, "link_counts")
    n_slices = -(-counts.count() // slice_pairs) or 1

    def scored(nth: int) -> DataFrame:
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(n_slices)) == nth).toArrow().sort_by("pair")
        shared = spark.sparkContext.broadcast([table[c].to_numpy().astype(np.int64) for c in ("pair", "documents", "best")])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, documents, best = shared.value
            for batch in batches:
                for part in _parts(batch, pc.list_value_length(batch["a"]), _TOKENS):
                    row, pair, times = _links(part)
                    at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
                    here = known[at] == pair if len(known) else np.zeros(len(pair), bool)
                    row, at, times = row[here], at[here], times[here]
                    sums = [np.zeros(part.num_rows, np.int64) for _ in range(3)]
                    for total, weight in zip(sums, (1, best[at], documents[at])):
                        np.add.at(total, row, times * weight)
                    digest = [hashlib.sha256(t.as_buffer()).hexdigest() if len(t.as_buffer() or b"") else ""
                              for t in (_groups_text(part) if nth == 0 else [])] or [""] * part.num_rows
                    yield pa.RecordBatch.from_arrays([part["row"], *map(pa.array, sums), pa.array(digest, pa.string())],
                                                     ["row", "n_links", "n_best", "count_sum", "groups_sha256"])
        return aligned.select("row", "a", "b").mapInArrow(
            score, "row long, n_links long, n_best long, count_sum long, groups_sha256 string")
    with _small_batches(spark):
        parts = stage(reduce(DataFrame.unionByName, map(scored, range(n_slices))), "link_scores")
    return parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")],
                                    F.max("groups_sha256").alias("groups_sha256"))


def alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token groups under a byte-level and a piece tokenizer, and how common its links are.

    The files are looked up in ``tokenizer_dir``, by default the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                    os.path.join(folder, "piece_bpe_32k.model"))
    size = lambda c: F.size(c).cast("long")
    # Only sizes are joined, not the tokens.
    sizes = aligned.select("row", "doc_id", size("a").alias("n_a"), size("b").alias("n_b"),
                           size(F.filter("a", lambda x: x % 2 == 1)).alias("n_groups"))
    return sizes.join(link_scores(aligned, count_links(aligned)), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
