"""Removing passages that occur anywhere else, byte by byte.

A byte goes if a string of `length` bytes that covers it also starts elsewhere,
in another document or the same one.

Every string of that length has an anchor: the leftmost of its shorter strings
with the smallest hash.  Equal strings have equal anchors, so only where an
anchor occurs twice can a string be repeated.  Strings in a row with one anchor
form a run.  Where a whole run occurs twice, all its strings do.  Runs that only
partly agree with others are cut into blocks of neighbouring strings, at fixed
distances from the anchor.  All strings of a block share its core, so only blocks
whose core occurs twice are compared string by string.  Counts are summed before
they are shuffled, so a passage that very many documents share makes no large
group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import map_batches, per_text, settled

LENGTH = 200
ANCHOR = 50
STRETCH = 1 << 20
#: Strings in a block, and the bytes on either side of its core that some of them have.
BLOCK = 16
EDGE = BLOCK - 1
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: A random number for each byte value.
CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class StringHashes:
    """Hashes of all strings of one text, from sums over its bytes."""

    def __init__(self, data: bytes):
        size = len(data)
        powers = np.full(size + 1, BASE, np.uint64)
        powers[0] = 1
        self.back = np.full(size + 1, INVERSE, np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(CODES[np.frombuffer(data, np.uint8)] * powers[:-1], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ (hashes >> np.uint64(32))


def stretches(text: str | None, length: int):
    """Parts of a text's bytes that together hold every string of the length once, with their start."""
    data = (text or "").encode("utf-8", "surrogatepass")
    for start in range(0, max(len(data) - length + 1, 0), STRETCH):
        yield start, data[start : start + STRETCH + length - 1]


def runs(data: bytes, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First and last string of each run, its anchor's hash and its own."""
    hashes = StringHashes(data)
    at = np.arange(len(data) - anchor + 1)
    short = hashes.between(at, at + anchor)
    window, low, reach = length - anchor + 1, short, 1
    while 2 * reach <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < window:
        low = np.minimum(low[: len(low) - (window - reach)], low[window - reach :])
    # A run ends where the smallest hash changes, or its leftmost place is left behind.
    ends = np.flatnonzero(np.append((low[1:] != low[:-1]) | (short[: len(low) - 1] == low[:-1]), True))
    starts = np.append(0, ends[:-1] + 1)
    return starts, ends, low[starts], hashes.between(starts, ends + length)


def blocks(data: bytes, first: int, last: int, length: int, anchor: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """The blocks of a run: place of the block, its first and last string that the run has, hash of the core, and edges.

    The string that starts `t` bytes into a block is its core with the `EDGE`
    bytes of the edges from `t` on.
    """
    hashes = StringHashes(data[first : last + length])
    places = np.arange(length - anchor + 1)
    at = first + int(np.argmin(hashes.between(places, places + anchor)))
    begins = np.arange(at + (first - at) // BLOCK * BLOCK, last + 1, BLOCK)
    cores = hashes.between(begins + EDGE - first, begins + length - first).view(np.int64)
    for begin, core in zip(begins.tolist(), cores.tolist()):
        left, right = data[max(begin, 0) : begin + EDGE], data[begin + length : begin + length + EDGE]
        yield begin, max(first - begin, 0), min(last - begin, EDGE), core, left.rjust(EDGE, b"\0") + right.ljust(EDGE, b"\0")


def repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Where strings of `length` bytes occur that occur elsewhere, too.

    Returns doc_id, first and last: all strings that start from first to last.
    """

    def find(rows):
        for doc_id, text in rows:
            for offset, data in stretches(text, length):
                firsts, lasts, *hashes = runs(data, length, anchor)
                columns = (firsts + offset, lasts + offset, *(h.view(np.int64) for h in hashes))
                yield from zip([doc_id] * len(firsts), *(c.tolist() for c in columns))

    found = map_batches(docs.select("doc_id", "text"), "doc_id long, first long, last long, anchor long, whole long", find, size=65536)
    # Counts are written before they are joined, so that Spark can split a join at anchors that very many runs have.
    shared = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    found = settled(found.join(settled(shared.selectExpr("anchor", "low <> high AS mixed")), "anchor"))
    kinds = found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one"), F.first("mixed").alias("mixed"))
    kinds = settled(kinds.where("n > 1 OR mixed"))
    copied = found.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("doc_id", "first", "last")

    # One run of each kind is compared with those that share its anchor.
    asked = kinds.where("mixed").select("one.*").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("asked"))

    def cut(rows):
        for doc_id, text, wanted in rows:
            data = (text or "").encode("utf-8", "surrogatepass")
            for run in wanted:
                if run["last"] + length <= len(data):
                    yield from ((doc_id, *block) for block in blocks(data, run["first"], run["last"], length, anchor))

    kind = "doc_id long, begin long, low int, high int, core long, edges binary"
    parts = settled(map_batches(docs.select("doc_id", "text").join(asked, "doc_id"), kind, cut, size=16384))
    cores = settled(parts.groupBy("core").count().where("count > 1").select("core"))
    strings = parts.join(cores, "core").withColumn("t", F.explode(F.sequence("low", "high")))
    strings = strings.select("doc_id", (F.col("begin") + F.col("t")).alias("first"), F.xxhash64("core", "t", F.expr(f"substring(edges, t + 1, {EDGE})")).alias("string"))
    twice = settled(strings.groupBy("string").count().where("count > 1").select("string"))
    return copied.unionByName(strings.join(twice, "string").select("doc_id", "first", F.col("first").alias("last")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without its repeated bytes.

    Returns doc_id, n_bytes, n_removed, n_spans, the number of stretches taken
    out, and kept, the remaining bytes.  Texts count as UTF-8, NULL as empty.
    Rows with a NULL doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    covers = repeated_strings(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("covers"))

    def make():
        def cut(text, covers):
            data = (text or "").encode("utf-8", "surrogatepass")
            if not covers:
                return len(data), 0, 0, data
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, [c["first"] for c in covers], 1)
            np.add.at(edges, [c["last"] + length for c in covers], -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            return len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()

        return cut

    cut = per_text("n_bytes long, n_removed long, n_spans long, kept binary", make)(F.col("text"), F.col("covers"))
    return docs.join(covers, "doc_id", "left").select("doc_id", cut.alias("cut")).select("doc_id", "cut.*")
