"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage reads what the stage before it stored, so a stopped run loses one
stage at most.  All stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajlens.llm.decontamination import find_contamination
from trajlens.llm.lines import drop_repeated_lines
from trajlens.llm.packing import pack_sequences
from trajlens.llm.simhash import near_duplicate_groups
from trajlens.llm.tables import read
from trajlens.llm.toxicity import toxicity, train
from trajlens.storage import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not likely to be toxic; the model learns from all labelled documents."""
    model = train(docs, read(spark, data_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.7)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    return drop_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    copies = near_duplicate_groups(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = find_contamination(docs, read(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's words go in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stored before the next one reads it."""
    docs = read(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
