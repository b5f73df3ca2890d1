"""Pack documents into training sequences of a fixed length, best fit first.

Open sequences are kept in order of the room they have left, each with the
sources and duplicate clusters it already holds as bitmaps.  A document goes
into the tightest sequence that has room and no conflict: the search starts at
the first sequence with enough room and moves on until the bitmaps agree.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.llm.simhash import near_duplicate_groups
from trajlens.llm.tables import read

_GROUP_ROWS = 4096
_SCHEMA = "sequence_id long, position long, doc_id {id}, first_word long, n_words long"


def best_fit(sizes: list[int], labels: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """For each piece, largest first as given, its sequence and the position where it begins.

    ``labels`` and ``clusters`` are bitmaps; a sequence takes a piece only if it
    has none of the piece's bits.
    """
    room: list[tuple[int, int]] = []            # open sequences by room left
    held: list[tuple[int, int]] = []            # by sequence: labels, clusters
    placed = []
    for size, label, cluster in zip(sizes, labels, clusters):
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held[room[at][1]][0] & label or held[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(held)
            held.append((0, 0))
        placed.append((sequence, capacity - left))
        held[sequence] = (held[sequence][0] | label, held[sequence][1] | cluster)
        if left > size:
            insort(room, (left - size, sequence))
    return placed


def pack_sequences(docs: DataFrame, capacity: int = 2048, per_source: int = 4, near_copies: bool = False) -> DataFrame:
    """Where each document's words go: ``sequence_id``, ``position``, ``doc_id``, ``first_word``, ``n_words``.

    A document longer than ``capacity`` words fills whole sequences of its
    own; what is left of it is packed with others.  No sequence holds two
    documents with the same text (case aside), with ``near_copies`` no two of
    one group of near-duplicates either; a corpus without near-duplicates
    doesn't need that search.  None holds more than ``per_source`` documents of
    one source: a source has that many bits, and a document takes one of them
    by its key.

    Documents are dealt by key into groups of about 4,096, and each group is
    packed on its own, so the work grows with the corpus and a large source is
    spread over all groups.  Texts without words take a place of length zero in
    any sequence; null sources count as one source; repeated rows are packed like any others.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    n_groups = max(1, -(-docs.count() // _GROUP_ROWS))
    spread = F.xxhash64("doc_id", text)
    items = docs.select(
        "doc_id", "text", F.coalesce("source", F.lit("")).alias("source"), F.xxhash64(F.lower(text)).alias("cluster"),
        F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]++")).cast("long").alias("words"),
        F.pmod(spread, F.lit(per_source)).alias("part"),
        F.pmod(F.xxhash64(spread), F.lit(n_groups)).alias("group"))
    if near_copies:
        alone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
        items = near_duplicate_groups(items, keep=("source", "cluster", "words", "part", "group")).withColumn(
            "near", F.xxhash64("component_id", alone))
    else:
        items = items.withColumn("near", F.col("cluster"))
    items = items.select("doc_id", "source", "cluster", "near", "words", "part", "group")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["group"].iloc[0]) << 32
        group = group.assign(rest=group["words"] % capacity).sort_values(
            ["rest", "doc_id", "cluster"], ascending=[False, True, True])
        # Documents that fill their sequences exactly have nothing left to pack.
        whole = (group["rest"] == 0) & (group["words"] > 0)
        loose = group[~whole]
        # A text without words takes no room and is in nobody's way.
        bits = lambda codes: [1 << int(c) if words else 0 for c, words in zip(codes, loose["words"])]
        label = loose.groupby(["source", "part"], sort=False).ngroup()
        copies, near = (bits(pd.factorize(loose[c])[0]) for c in ("cluster", "near"))
        clusters = [c | n << len(loose) for c, n in zip(copies, near)]
        placed = best_fit(loose["rest"].tolist(), bits(label), clusters, capacity)
        rows = [(number + seq, at, doc, words - rest, rest) for (seq, at), doc, words, rest in
                zip(placed, loose["doc_id"], loose["words"], loose["rest"])]
        full = number + 1 + max((seq for seq, _ in placed), default=-1)
        for doc, words in zip(group["doc_id"], group["words"]):
            for first in range(0, words - capacity + 1, capacity):
                rows.append((full, 0, doc, first, capacity))
                full += 1
        return pd.DataFrame(rows, columns=["sequence_id", "position", "doc_id", "first_word", "n_words"])

    return items.groupBy("group").applyInPandas(pack, _SCHEMA.format(id=id_type))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences of all documents, near-duplicates apart."""
    return pack_sequences(read(spark, data_dir, "documents"), near_copies=True)
