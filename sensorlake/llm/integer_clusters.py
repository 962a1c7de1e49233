"""Clustering of vectors around centroids in exact integer arithmetic.

Every step is a Spark expression.  The centroids stand in the plan as literal
arrays.  A vector's distances to them are sums over pairs of components, and the
smallest (distance, centroid) wins.  New centroids come from one sum for each
component, partly summed before the shuffle, so a cluster may hold any share of
all vectors.  As all numbers are integers, results don't depend on the order in
which rows are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import settled
from sensorlake.llm.vectors import integer_vectors
from sensorlake.sources.tables import spread

Centroid = Sequence[int]


def literal(values: Sequence[int]) -> str:
    return f"array({', '.join(f'{v}L' for v in values)})"


def nearest_centroid(vector: Column, centroids: Sequence[Centroid]) -> Column:
    """The squared distance to the nearest centroid and its number, the smaller one on ties."""

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    arrays = F.expr(f"array({', '.join(map(literal, centroids))})")
    return F.array_min(F.transform(arrays, lambda centroid, number: F.struct(distance(centroid).alias("distance"), number.alias("cluster"))))


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> list[Centroid]:
    """The vectors whose ids have the smallest hashes; the driver sees only these."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [vector for _, vector in vectors.select(place.alias("place"), "vector").orderBy("place", "vector").limit(clusters).collect()]


def moved(vectors: DataFrame, centroids: Sequence[Centroid]) -> list[Centroid]:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""
    size = len(centroids[0])
    near = vectors.select("vector", nearest_centroid(F.col("vector"), centroids)["cluster"].alias("cluster"))
    sums = near.groupBy("cluster").agg(F.count("*"), *(F.sum(F.col("vector")[i]) for i in range(size)))
    means = {cluster: [total // count for total in totals] for cluster, count, *totals in sums.collect()}  # a row for each cluster
    return [means.get(i, centroid) for i, centroid in enumerate(centroids)]


def cluster_vectors(table: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: str = "2") -> DataFrame:
    """Each vector's cluster after some rounds of moving centroids to their vectors' means.

    `table` has vec_id and embedding; other columns are left out.  Components
    count as floor(scale * x).  Vectors that are NULL, hold a NULL or non-finite
    component, or don't have `length` components take no part.  With fewer
    vectors than clusters, each starts a cluster; without any, the result is
    empty.  Components so large that a squared distance exceeds a long raise an
    error.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all vectors), and
    centroid_sha256, a digest of the final centroid's components.
    """
    vectors = settled(spread(integer_vectors(table, scale).where(F.size("vector") == length)))
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        centroids = [[0] * length]
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    near = settled(vectors.select("vec_id", nearest_centroid(F.col("vector"), centroids).alias("near")).select("vec_id", "near.*"))
    sums = dict(near.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each cluster
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    return near.select(
        "vec_id",
        "cluster",
        "distance",
        F.expr(literal([sums.get(i, 0) for i in range(len(centroids))]))[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"),
    )
