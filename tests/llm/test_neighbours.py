"""Nearest neighbour search against brute force."""

import numpy as np
import pandas as pd
import pytest

from trajlens.llm import neighbours
from trajlens.llm.neighbours import nearest


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1))
    x[100:300] = x[100]                                     # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    got = nearest(vectors, vectors.where("id % 20 = 0"), k=10).toPandas()
    hits = 0
    for query, part in got.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        best = np.argsort(-np.round(score, 9), kind="stable")[:10]
        assert part.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        np.testing.assert_allclose(part["score"], score[part["vec_id"]])
        hits += len(set(best) & set(part["vec_id"]))
    assert got["query_id"].nunique() == 30
    assert hits >= 0.9 * 300


def test_few_vectors_give_all_others(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "id long, vector array<double>")
    got = nearest(vectors, vectors.where("id = 0"), k=5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 1.0), (1, 0.0)]
    assert nearest(vectors.where("false"), vectors.where("false")).count() == 0


@pytest.mark.parametrize("scale", [1, 1e155, 1e-162])       # sums that overflow, and products below the smallest number
def test_a_block_keeps_the_exact_best_and_the_smaller_id_of_equal_scores(scale):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.standard_normal((200, 12)), rng.integers(-1, 2, (200, 12)).astype(float)]) * scale
    ids = rng.permutation(400)
    stored, queries = pd.DataFrame({"id": ids, "vector": list(x)}), pd.DataFrame({"id": ids[150:250], "vector": list(x[150:250])})
    with np.errstate(over="ignore", invalid="ignore"):
        got = neighbours._nearest(7)(queries, stored)
        for query, v in zip(queries["id"], queries["vector"]):
            scored = sorted((-s, i) for s, i in zip((x * v).sum(1), ids) if i != query and s > -np.inf)[:7]
            part = got[got["query_id"] == query]
            assert list(zip(-part["score"], part["vec_id"])) == scored


def test_vectors_are_shuffled_only_to_their_groups(spark):
    def side():
        rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 9)], "id long, vector array<float>")
        return neighbours._by_bucket(neighbours._hashed(rows, neighbours.Hashing(), 10.0, False), 1)
    assert side().count() == 8 * neighbours.Hashing().tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = neighbours._search(side(), side(), 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2     # the block sizes go to the vectors
