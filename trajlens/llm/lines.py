"""Remove lines that many documents repeat, such as headers, licences and navigation.

Two Bloom filters hold the lines seen once and seen again.  Only lines that
look repeated are shuffled, to count their documents exactly and to choose the
one document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trajlens.llm import filters
from trajlens.llm.tables import read

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _keys(text: Column, min_chars: int) -> Column:
    """Distinct keys of a text's lines: blanks stripped, A-Z lower-cased, short lines left out."""
    key = F.transform(F.split(F.translate(text, _UPPER, _LOWER), "\n", -1), lambda l: F.trim(l, F.lit(_BLANKS)))
    return F.array_distinct(F.filter(key, lambda k: F.length(k) >= min_chars))


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("dropped", T.LongType())]))
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Texts without the lines whose keys are listed, and how many lines went."""
    fold = str.maketrans(_UPPER, _LOWER)
    for texts, drops in batches:
        out = []
        for text, drop in zip(texts, drops):
            if text is None or drop is None:
                out.append((text, 0))
                continue
            lines, gone = text.split("\n"), set(drop)
            kept = [l for l in lines if l.strip(_BLANKS).translate(fold) not in gone]
            out.append(("\n".join(kept), len(lines) - len(kept)))
        yield pd.DataFrame(out, columns=["text", "dropped"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        log2_bits: int = 27) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the largest ``doc_id`` that holds them.

    Lines are compared without surrounding blanks and without ASCII case;
    lines under ``min_chars`` code points stay.  All columns are returned with
    ``text`` rewritten, and ``lines_dropped`` counts what went, in place of a given column of that name.  Null texts stay null, rows that share a ``doc_id``
    count as one document, and rows without one stay as they are.
    ``log2_bits`` sizes each filter (2**27 bits are 16 MB); a smaller one only
    shuffles more lines.
    """
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    hashes = known.select(F.explode(F.transform(_keys(F.col("text"), min_chars), lambda k: F.xxhash64(k))))
    # Filters hold documents' distinct lines, so "seen again" means "in another document".
    shared = filters.build(hashes, log2_bits).share(docs.sparkSession)

    @F.pandas_udf("boolean")
    def repeated(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = filters.SeenFilters(*shared.value)
        for h in batches:
            yield pd.Series(seen.repeated(h.to_numpy().view(np.uint64)))

    suspects = (known.select("doc_id", F.explode(_keys(F.col("text"), min_chars)).alias("_key"))
                .where(repeated(F.xxhash64("_key"))))
    common = (suspects.groupBy("_key").agg(F.count_distinct("doc_id").alias("_docs"), F.max("doc_id").alias("_keeper"))
              .where(F.col("_docs") >= min_docs))
    drops = (suspects.join(common, "_key").where(F.col("doc_id") != F.col("_keeper"))
             .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("_key").alias("_drop")))
    rows = docs.select(F.struct("*").alias("row"))
    cut = (rows.join(drops, F.col("row.doc_id") == F.col("_id"), "left")
           .withColumn("cut", _without("row.text", "_drop")))
    kept = [(F.col("cut.text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_dropped"]
    return cut.select(*kept, F.col("cut.dropped").alias("lines_dropped"))


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated, and a digest of what is left."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    return (drop_repeated_lines(docs.withColumn("n_lines", breaks.cast("long") + 1))
            .select("doc_id", "n_lines", F.col("lines_dropped").alias("n_dropped"),
                    F.sha2("text", 256).alias("kept_sha256")))
