"""Approximate nearest neighbours by learned partitions.

On a bounded sample of the vectors, the exact neighbour graph is built and cut
into partitions of equal size with few edges between them.  A small classifier
learns which partition a vector belongs to.  It then places every vector of the
table, and sends each query to its most probable partitions, where all vectors
are compared with it by their exact distance.

Partitions are compared in blocks of bounded size, so a partition that holds a
large part of all vectors, such as copies of one, is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.rows import per_text, settled

SAMPLE = 6_000
BLOCK = 8_192


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """The exact nearest neighbours of each sampled vector, by position, nearest first."""
    neighbours = min(neighbours, len(vectors) - 1)
    squares = (vectors**2).sum(axis=1)
    found = np.empty((len(vectors), neighbours), np.int64)
    for start in range(0, len(vectors), 512):
        rows = slice(start, start + 512)
        distances = squares - 2 * vectors[rows] @ vectors.T
        distances[np.arange(len(distances)), np.arange(len(vectors))[rows]] = np.inf
        if neighbours:
            near = np.argpartition(distances, neighbours - 1, axis=1)[:, :neighbours]
            order = np.argsort(np.take_along_axis(distances, near, axis=1), axis=1, kind="stable")
            found[rows] = np.take_along_axis(near, order, axis=1)
    return found


def cut_graph(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 25, seed: int = 3) -> np.ndarray:
    """Partitions of about equal size that keep most neighbours together.

    Starts from the nearest of a few random centres and then moves vectors, the
    most willing first, to where most of their neighbours are, while there is room.
    """
    random = np.random.default_rng(seed)
    centres = vectors[random.choice(len(vectors), parts, replace=False)]
    part = (-2 * vectors @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
    room = int(np.ceil(1.1 * len(vectors) / parts))
    rows = np.repeat(np.arange(len(graph)), graph.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (rows, part[graph.ravel()]), 1.0)
        np.add.at(votes, (graph.ravel(), part[rows]), 1.0)
        sizes = np.zeros(parts, np.int64)
        placed = np.full(len(vectors), -1)
        wishes = np.argsort(-votes, axis=1, kind="stable")
        for i in np.argsort(-votes.max(axis=1), kind="stable"):
            placed[i] = next(p for p in wishes[i] if sizes[p] < room)
            sizes[placed[i]] += 1
        if (placed == part).all():
            break
        part = placed
    return part


@dataclass(frozen=True)
class Router:
    """One hidden layer between a vector and the chances of the partitions."""

    first: np.ndarray
    second: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum(with_one(vectors) @ self.first, 0)
        return with_one(hidden) @ self.second


def with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def train_router(vectors: np.ndarray, targets: np.ndarray, hidden: int = 96, epochs: int = 40, rate: float = 0.003, seed: int = 3) -> Router:
    """Learn the share of each partition among a vector's neighbours, by gradient descent with moments."""
    random = np.random.default_rng(seed)
    weights = [random.normal(0, np.sqrt(2 / n), (n + 1, m)) for n, m in ((vectors.shape[1], hidden), (hidden, targets.shape[1]))]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(vectors)), max(1, len(vectors) // 128)):
            inputs = with_one(vectors[batch])
            hidden_in = inputs @ weights[0]
            hidden_out = with_one(np.maximum(hidden_in, 0))
            scores = hidden_out @ weights[1]
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (chances / chances.sum(axis=1, keepdims=True) - targets[batch]) / len(batch)
            gradients = [inputs.T @ ((error @ weights[1][:-1].T) * (hidden_in > 0)), hidden_out.T @ error]
            step += 1
            for w, m, s, g in zip(weights, means, squares, gradients):
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Router(*weights)


def fit_router(vectors: np.ndarray, parts: int, recall: float, closest: int, neighbours: int = 12) -> tuple[Router, int] | None:
    """A router, and how many partitions a query must visit to find the wanted share of its `closest` neighbours.

    The number is measured on a fifth of the vectors that the router doesn't
    learn from.  None if there are too few vectors to part.
    """
    if len(vectors) < 4 * parts:
        return None
    graph = neighbour_graph(vectors, neighbours)
    part = cut_graph(graph, vectors, parts)
    targets = np.zeros((len(vectors), parts))
    np.add.at(targets, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph.ravel()]), 1 / graph.shape[1])
    targets[np.arange(len(vectors)), part] += 1
    aside = np.arange(len(vectors)) % 5 == 0
    router = train_router(vectors[~aside], targets[~aside] / 2)
    scores = router.scores(vectors)
    ranks = np.argsort(np.argsort(-scores[aside], axis=1), axis=1)
    needed = np.take_along_axis(ranks, scores.argmax(axis=1)[graph[aside, :closest]], axis=1)
    return router, int(np.quantile(needed, recall)) + 1


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    table: DataFrame, is_query: Column, k: int = 10, parts: int = 256, recall: float = 0.95, sample: int = SAMPLE
) -> DataFrame:
    """Each query's k nearest other vectors found, by Euclidean distance.

    `table` has vec_id and embedding; rows where `is_query` holds are the
    queries.  Returns query_id, rank from 1, vec_id and score, the distance in
    double precision; ties go to the smaller vec_id.  Vectors that are NULL,
    zero, or hold a NULL or non-finite component take no part, and vectors of
    different lengths are not compared.  The partitions are learned from about
    `sample` vectors, whatever the table's size; every vector is placed.  Each
    query visits as many partitions as the wanted recall takes on the sample:
    few where vectors form clusters, half of them or more where they hardly do.
    The denser the table is beside its sample, the nearer are the neighbours that
    count, and the fewer partitions hold them.  With fewer than four vectors for
    each partition there is only one, so the search is exact.
    """
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query")).where(usable(F.col("vector")))
    total, length = rows.agg(F.count("*"), F.mode(F.size("vector"))).first()
    place = F.pmod(F.xxhash64("vec_id", F.lit("fit")), F.lit(1_000_000))
    drawn = rows.where((F.size("vector") == (length or 0)) & (place < int(1_000_000 * min(1.0, sample / max(total, 1))))).select("vector").collect()
    # Of a query's k nearest vectors, the sample has about this many.
    closest = max(1, round(k * len(drawn) / max(total, 1)))
    fitted = fit_router(np.array([v for (v,) in drawn]).reshape(len(drawn), length or 0), parts, recall, closest)
    shared = table.sparkSession.sparkContext.broadcast(fitted)

    def make():
        def route(vector, query):
            if shared.value is None or len(vector) != length:
                return ([0],)
            router, probes = shared.value
            scores = router.scores(np.array([vector]))[0]
            return (np.argsort(-scores, kind="stable")[: probes if query else 1].tolist(),)

        return route

    routed = settled(rows.select("*", per_text("parts array<int>", make)(F.col("vector"), F.col("query"))["parts"].alias("parts")))
    placed = routed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    # A partition's vectors and its queries are dealt to blocks; each pair of blocks is one group.
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    asked = routed.where("query").select("vec_id", "vector", F.explode("parts").alias("part"))
    ask_blocks = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("ask_blocks"))
    sizes = F.broadcast(blocks.join(ask_blocks, "part"))  # a row for each partition
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block")
    ask_block = F.pmod(F.xxhash64("vec_id"), F.col("ask_blocks")).alias("ask_block")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    stored = placed.join(sizes, "part").select("part", block, every("ask_blocks").alias("ask_block"), "vec_id", "vector")
    asked = asked.join(sizes, "part").select("part", every("blocks").alias("block"), ask_block, "vec_id", "vector").toDF("part", "block", "ask_block", "query_id", "asked")

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        lengths = vectors["vector"].map(len)
        for size, same in queries.groupby(queries["asked"].map(len)):
            near = vectors[lengths == size]
            if near.empty:
                continue
            ids, values = near["vec_id"].to_numpy(), np.stack(near["vector"])
            for query_id, vector in zip(same["query_id"], same["asked"]):
                distances = np.sqrt(((values - vector) ** 2).sum(axis=1))
                distances[ids == query_id] = np.inf
                best = np.lexsort((ids, distances))[:k] if len(ids) <= 4 * k else nearest_of(ids, distances, k)
                found += [(query_id, ids[i], distances[i]) for i in best if ids[i] != query_id]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["part", "block", "ask_block"]
    pairs = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_of(ids: np.ndarray, distances: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k smallest distances, ties to smaller ids."""
    limit = np.partition(distances, k - 1)[k - 1]
    close = np.flatnonzero(distances <= limit)
    return close[np.lexsort((ids[close], distances[close]))[:k]]
