"""K-means over encoded subvectors against plain arithmetic on the vectors."""

import numpy as np
import pytest

from trajlens.llm import centroids


def plain(x, c, rounds):
    nearest = lambda: ((x[:, None, :] - c) ** 2).sum(2)
    for _ in range(rounds):
        a = nearest().argmin(1)
        c = np.array([x[a == j].sum(0) // (a == j).sum() if (a == j).any() else c[j] for j in range(len(c))])
    d = nearest()
    return d.argmin(1), d.min(1), c


@pytest.mark.parametrize("spread", [2, 500])            # few distinct subvectors give wide blocks, many give narrow ones
def test_clusters_equal_plain_arithmetic(spark, spread):
    rng = np.random.default_rng(1)
    x = rng.integers(-spread, spread, (400, 6)) + rng.integers(0, 3, (400, 1)) * spread
    x[50:250] = x[50]                                   # copies of one vector, two of them first centroids
    rows = [(i // 2, v.tolist(), 7) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>, cluster int").repartition(5)
    first = np.array([x[0], x[50], x[50], x[300], x[301]])
    start = spark.createDataFrame([(v.tolist(),) for v in first], "vector array<long>")
    got, final = centroids.cluster(vectors, start, rounds=4, chunk=37)
    near, distance, expected = plain(x, first, 4)
    assert final.tolist() == expected.tolist()
    assert sorted(tuple(r) for r in got.collect()) == sorted((i // 2, int(a), int(d)) for i, (a, d) in enumerate(zip(near, distance)))


def test_blocks_lose_nothing():
    rng = np.random.default_rng(2)
    x = np.hstack([rng.integers(0, 2, (200, 5)), rng.integers(-1000, 1000, (200, 4))])
    blocks = centroids._unpack(centroids._pack(centroids.encode_blocks(x)))
    assert 1 < len(blocks) < 9
    assert (np.hstack([s[c] for s, c in blocks]) == x).all()


def test_odd_embeddings_take_no_part(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.0001]), (2, [0.25, 0.0]), (3, None), (4, [1.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = centroids.embedding_clusters(spark, str(tmp_path), width=2).collect()
    assert sorted(r["vec_id"] for r in got) == [1, 2]
    assert {(r["distance"], r["inertia"]) for r in got} == {(0, 0)}
    assert centroids.embedding_clusters(spark, str(tmp_path), width=3).count() == 0
