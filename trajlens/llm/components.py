"""Connected components of a graph whose links do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajlens.storage import stage


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of the links ``a``-``b``, the smallest node of its component: ``node``, ``component``.

    Every round joins each node to the first of its neighbours in a hashed
    order that changes with the round, and continues on the joined graph.  A
    random order removes a constant share of the nodes a round, also in long
    chains, and a node's neighbours are only ever reduced to one value, so a
    node with very many links is no heavier than its partial aggregates.
    """
    links = stage(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "component_links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = nodes.select("node", F.col("node").alias("root"))
    step = 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.xxhash64(F.col(c), F.lit(step))
        first = both.groupBy("a").agg(F.min(F.struct(order("b").alias("h"), F.col("b").alias("n"))).alias("m"))
        joined = stage(first.select(F.col("a").alias("old"), F.least(
            F.struct(order("a").alias("h"), F.col("a").alias("n")), "m")["n"].alias("new")), "component_step")
        found = stage(found.join(joined, F.col("root") == F.col("old"), "left")
                      .select("node", F.coalesce("new", "root").alias("root")), "component_roots")
        end = lambda c: joined.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}"))
        links = stage(links.join(end("a"), "a").join(end("b"), "b")
                      .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                      .where(F.col("a") != F.col("b")).distinct(), "component_links")
        step += 1
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")
