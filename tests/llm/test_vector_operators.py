"""Clustering and exact search of vectors, against plain loops over small tables with odd rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import exact_top
from sensorlake.llm.exact_top import TopScores, highest_products, segment_statistics
from sensorlake.llm.integer_clusters import cluster_vectors

VECTORS = "vec_id long, embedding array<float>, cluster int, score string, asked string, vector string"


def vectors(spark, embeddings):
    """Vectors with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, e, 7, "x", "y", "z") for i, e in enumerate(embeddings)], VECTORS)


def odd_embeddings(length, rows=150):
    rng = np.random.default_rng(5)
    found = rng.normal(size=(rows, length)).round(1).tolist()
    found[3:9] = [None, [None] * length, [float("nan")] * length, [float("inf")] * length, [], [0.0] * length]
    found[20:60] = [found[19]] * 40
    return found


def finite(embeddings):
    return {i: e for i, e in enumerate(embeddings) if e is not None and all(x is not None and np.isfinite(x) for x in e)}


def integers(embedding, scale, length):
    values = np.floor(scale * np.array(embedding, np.float32).astype(float)).astype(int).tolist()
    return values + [0] * (length - len(values))


def test_clusters_equal_a_plain_loop(spark):
    embeddings = odd_embeddings(4)
    kept = {i: integers(e, 256, 4) for i, e in finite(embeddings).items() if len(e) == 4}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:5]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(3):
        placed = {i: nearest(v)[1] for i, v in kept.items()}
        groups = [[kept[i] for i in kept if placed[i] == n] for n in range(5)]
        centroids = [[sum(column) // len(g) for column in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    near = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, n in near.values() if n == cluster) for cluster in range(5)]
    want = [(i, n, d, inertia[n], sum(inertia), sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in near.items()]
    got = cluster_vectors(vectors(spark, embeddings), clusters=5, rounds=3, length=4)
    assert sorted(map(tuple, got.collect())) == want


def test_clusters_of_few_and_no_vectors(spark):
    two = cluster_vectors(vectors(spark, [[1.0, 2.0], [3.0, 4.0]]), length=2)
    assert {(r.distance, r.cluster_inertia, r.inertia) for r in two.collect()} == {(0, 0, 0)}
    none = cluster_vectors(vectors(spark, [None]), length=2)
    assert none.count() == 0 and none.columns == two.columns


@pytest.mark.parametrize("length", [3, 40])
def test_highest_products_equal_a_full_sort(spark, monkeypatch, length):
    monkeypatch.setattr(exact_top, "BLOCK", 40)  # several blocks of each kind
    monkeypatch.setattr(exact_top, "ASK_BLOCK", 10)
    embeddings = odd_embeddings(length)
    kept = {i: np.array(integers(e, 64, length)) for i, e in finite(embeddings).items()}
    want = []
    for q in (i for i in kept if i % 7 == 0):
        best = sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:6]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = highest_products(vectors(spark, embeddings), F.col("vec_id") % 7 == 0, k=6)
    assert sorted(map(tuple, got.collect())) == want


def test_fewer_candidates_than_asked_for(spark):
    is_query = F.col("vec_id") == 0
    assert [tuple(r) for r in highest_products(vectors(spark, [[1.0], [2.0]]), is_query).collect()] == [(0, 1, 1, 64 * 128)]
    assert highest_products(vectors(spark, [[1.0]]), is_query).count() == 0
    assert highest_products(vectors(spark, [None]), is_query).count() == 0


def test_segment_statistics_bound_products():
    rng = np.random.default_rng(8)
    a, b = rng.integers(-50, 50, (30, 64)), rng.integers(-50, 50, (40, 64))
    for segments in (1, 5, 16, 64):
        bounds = segment_statistics(a, segments) @ segment_statistics(b, segments).T
        assert (bounds + 1e-6 >= a @ b.T).all()


def test_candidates_below_the_bounds_are_left_out():
    """Vectors far from all queries are ruled out by their segments alone."""
    near, far = np.full((30, 64), 9), np.full((500, 64), -9)
    best = TopScores(np.array([1000]), np.full((1, 64), 10), 5)
    best.add(np.arange(30), near)
    compared = []
    best._merge = lambda row, vec_id, score: compared.append(len(row))
    best.add(np.arange(30, 530), far)
    assert compared == [] and best.vec_id.tolist() == [0, 1, 2, 3, 4]


def test_large_components_stay_exact():
    large = np.array([[3_000_000_001, 1], [3_000_000_001, 2]])
    best = TopScores(np.array([9]), np.array([[3_000_000_001, 1]]), 1)
    best.add(np.array([0, 1]), large)
    assert best.vec_id.tolist() == [1] and best.score.tolist() == [3_000_000_001**2 + 2]
