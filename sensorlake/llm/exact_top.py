"""Exact search for the vectors with the highest inner products.

Candidates are ruled out by bounds from a few numbers for each segment of a
vector: its mean and its deviation.  In a segment of m components, the inner
product of two vectors is at most m times the product of the means plus the
product of the deviations.  (Equally, that bounds their distance from below.)
Such bounds are inner products themselves, of vectors that are far shorter, so
one matrix product gives them for many pairs at once.  They are taken with
segments from coarse to fine.  Only vectors that some query can still want are
compared in full.

Queries and candidates are dealt to blocks of bounded size, and each pair of
blocks is one task's work.  So no task holds more than two blocks, however
large the table is and however many vectors are alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.rows import settled
from sensorlake.llm.vectors import integer_vectors

#: Candidates and queries in a block, on average, and candidates that are compared at once.
BLOCK, ASK_BLOCK, CHUNK = 16384, 2048, 1024
#: Numbers of segments, from coarse to fine.
SEGMENTS = (4, 16, 32)
#: Up to this size, sums of products are exact in double precision.
EXACT = float(1 << 53)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, weighted so that inner products of the rows bound those of the vectors."""
    size = -(-vectors.shape[1] // segments)
    parts = np.pad(vectors.astype(float), ((0, 0), (0, size * segments - vectors.shape[1]))).reshape(len(vectors), segments, size)
    return np.hstack([parts.mean(axis=2), parts.std(axis=2)]) * np.sqrt(size)


class TopScores:
    """The k best candidates so far of each query in a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.statistics = {s: segment_statistics(queries, s) for s in SEGMENTS if s < queries.shape[1]}
        self.limits = np.full(len(queries), -np.inf)
        self.row, self.vec_id, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rows, columns = np.arange(len(self.queries)), np.arange(len(vectors))
        for segments, statistics in self.statistics.items():
            bounds = statistics[rows] @ segment_statistics(vectors[columns], segments).T
            possible = bounds * (1 + 1e-9) + 1e-6 >= self.limits[rows, None]
            rows, columns = rows[possible.any(axis=1)], columns[possible.any(axis=0)]
            if not len(columns):
                return
        queries, vectors, ids = self.queries[rows], vectors[columns], ids[columns]
        largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
        kind = np.float64 if largest < EXACT else np.int64
        scores = (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
        other = ids != self.query_ids[rows, None]
        if len(ids) > self.k:  # one of the candidates may be the query itself
            self.limits[rows] = np.maximum(self.limits[rows], np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        row, column = np.nonzero(other & (scores >= self.limits[rows, None]))
        self._merge(rows[row], ids[column], scores[row, column])

    def _merge(self, row: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        row, vec_id, score = (np.concatenate(pair) for pair in ((self.row, row), (self.vec_id, vec_id), (self.score, score)))
        order = np.lexsort((vec_id, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        order = order[rank < self.k]
        self.row, self.vec_id, self.score = row[rank < self.k], vec_id[order], score[order]
        full = self.row[rank[rank < self.k] == self.k - 1]
        self.limits[full] = np.maximum(self.limits[full], self.score[rank[rank < self.k] == self.k - 1])


def matrix(vectors: pa.ChunkedArray, length: int) -> np.ndarray:
    """Lists of integers as rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), length), np.int64)
    rows[np.arange(length) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def highest_products(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's k other vectors with the highest inner products, all of them if there are fewer.

    `table` has vec_id and embedding; rows where `is_query` holds are the
    queries, and all rows with another vec_id are their candidates.  Components
    count as floor(scale * x), so scores are exact integers.  Vectors that are
    NULL or hold a NULL or non-finite component take no part; of two vectors of
    different lengths, the shorter one counts as ending in zeros.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.
    """
    rows = settled(integer_vectors(table, scale, F.coalesce(is_query, F.lit(False)).alias("asked")))
    total, queries, length = rows.agg(F.count("*"), F.count_if("asked"), F.max(F.size("vector"))).first()
    blocks, ask_blocks = (max(1, -(-n // size)) for n, size in ((total, BLOCK), (queries, ASK_BLOCK)))
    number = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    stored = rows.select(number(blocks).alias("block"), every(ask_blocks).alias("ask_block"), "vec_id", "vector")
    asked = rows.where("asked").select(every(blocks).alias("block"), number(ask_blocks).alias("ask_block"), "vec_id", "vector")

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        best = TopScores(asked["vec_id"].to_numpy(), matrix(asked["vector"], length), k)
        for start in range(0, len(stored), CHUNK):
            part = stored.slice(start, CHUNK)
            best.add(part["vec_id"].to_numpy(), matrix(part["vector"], length))
        return pa.table({"query_id": best.query_ids[best.row], "vec_id": best.vec_id, "score": best.score})

    keys = ["block", "ask_block"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
