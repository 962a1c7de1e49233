"""Groups of documents whose sets of word n-grams are nearly the same.

Documents link when the Jaccard similarity of their shingle sets reaches a
limit; the result is each document's connected component.  The search uses
parity sketches.  A sketch cuts the range of shingle hashes into segments and
holds the XOR of the hashes in each.  A shingle that only one of two documents
has changes one segment, so the number of differing segments is at most the
size of the sets' symmetric difference, which the similarity limit bounds.

* Sets are dealt to bands by size; similar sets share a band, as sets near a
  band's lower end also visit it from below.
* A band's sketches have more segments than similar sets can differ in, so by
  the pigeonhole principle such sets agree in some segments: they meet in a
  join on equal segments.  For large sets fewer segments do, as the differences
  fall on them at random: their number is chosen so that the chance of too
  little agreement is below one in a million million.
* Shingles that many documents have, such as those of a common passage, are left
  out of the sketches, which takes nothing from the bound.  Documents that
  consist of little else meet under the sketches of their whole sets.
* In each group of equal segments, one pivot is compared with all others by
  their whole sets.  Only documents that are still in different components
  after that are compared with each other, and each document may leave out the
  few segments that it shares with the most components, as similar sets agree
  in more than these.  Near copies outside the limit share hundreds of segments;
  nearly all such pairs are met in one of these only.
* Every set also has a bit sketch of fixed length: each shingle flips one bit.
  Sets differ in at least as many shingles as their sketches in bits, so pairs
  whose sketches are too far apart go before any text is read.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.components import connected_components
from sensorlake.llm.rows import map_batches, per_text, settled

SHINGLE = 5
PERCENT = 80
MIX = np.uint64(0x9E3779B97F4A7C15)
#: A key's lowest bits hold its band, and whether the sketch is of the whole set.
BANDS = 64
FILTER_BITS = 1 << 23
#: Sets with fewer shingles can have each of them as a key.
SMALL = 27
#: 64-bit words in a set's bit sketch.
WORDS = 8
#: The sorted distinct 64-bit hashes that stand for a text's set.
Hashes = Callable[[str | None], np.ndarray]
#: Common shingles are those that at least this many documents and about this share of them all have.
COMMON, SHARE = 10, 1 / 400
#: Shingles are counted in a table with two to this power places.
PLACES = 22
#: Parts that a document's keys are dealt to, to find one that it shares with another.
PARTS = 8
#: Documents that a task counts at least.  With few, nearly every shingle would reach its share of them.
COUNTED = 4_096


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of `size` words.

    Words are split at ASCII white space, with A-Z in lower case.  A text with
    fewer words is one run; one without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : i + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def differing(largest: int, percent: int) -> int:
    """The most shingles in which similar sets up to this size can differ."""
    return 2 * largest * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def band(number: int, percent: int) -> tuple[int, int, int, int]:
    """Least size, size above the largest, segments, and how many a document may leave out for each of two reasons."""
    least = 1
    for _ in range(number):
        least = math.ceil(least * 1.5)
    above = math.ceil(least * 1.5)
    most = differing(above - 1, percent)
    spare = min(8, 2 + most // 20)
    surely = most + 1 + 2 * spare
    segments = 85  # equal segments to expect: fewer than 2 * 8 + 1 are then as good as impossible
    while segments < surely and segments * math.exp(-most / segments) < 85:
        segments += 1 + segments // 64
    return least, above, min(segments, surely), spare


def segment_keys(hashes: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set meets similar ones, one for each segment of its sketches.

    Of two similar sets, at least one segment's key that isn't left out is the
    same: either one of them has few empty segments without the common shingles,
    or both use the sketches of their whole sets, too.  Sets so small that one
    differing shingle is too much get no keys, as only equal ones are similar.
    Other small sets whose sketches have many empty segments also meet under their
    own shingles: empty segments would be the same for sets that share nothing.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    number = 0
    while band(number, percent)[1] <= len(hashes):
        number += 1
    bands = [number] + [number + 1] * (len(hashes) * 100 // percent >= band(number + 1, percent)[0])
    rare = hashes[~marked(hashes, common)]
    found = []
    for number in bands:
        least, above, segments, spare = band(number, percent)
        if differing(above - 1, percent) == 0:
            continue
        used, sketch = sketched(rare, segments)
        found.append(keys_of(used, sketch, number))
        if segments - len(used) > spare:
            used, sketch = sketched(hashes, segments)
            many_empty = segments - len(used) > spare
            if many_empty and above <= SMALL and least * percent > 100 * spare:
                # Similar sets share more shingles than may be left out.
                found.append(keys_of(np.full(len(hashes), segments, np.uint64), hashes, number + BANDS))
            elif many_empty:
                full = np.zeros(segments, np.uint64)
                full[used] = sketch
                used, sketch = np.arange(segments, dtype=np.uint64), full
            found.append(keys_of(used, sketch, number + BANDS))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def sketched(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The segments that aren't empty, and the XOR of the hashes in each."""
    at = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(at, prepend=np.uint64(segments)))
    return at[starts], np.bitwise_xor.reduceat(hashes, starts) if len(starts) else hashes


def keys_of(used: np.ndarray, sketch: np.ndarray, kind: int) -> np.ndarray:
    keys = (sketch ^ (used * MIX)) * MIX
    keys ^= keys >> np.uint64(31)
    return (keys & ~np.uint64(2 * BANDS - 1) | np.uint64(kind)).view(np.int64)


def bit_sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each of WORDS * 64 parts of the hashes' range: whether the set has an odd number of hashes there."""
    flips = np.bincount((hashes % np.uint64(64 * WORDS)).astype(np.int64), minlength=64 * WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def bits_near(percent: int) -> Column:
    """Whether the bit sketches of a pair's sets, in columns of a and b, leave it possible that the sets are similar."""
    differing = sum((F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(WORDS)), F.lit(0))
    return differing * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)


def places(hashes: np.ndarray) -> np.ndarray:
    return (hashes * MIX) >> np.uint64(64 - PLACES)


def marked(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Whether each shingle's place has its bit set in the map of common ones."""
    at = places(hashes)
    return (common[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def common_shingles(docs: DataFrame, hashes_of: Hashes) -> np.ndarray:
    """A bit map of fixed size of the shingles that many documents have; any map gives right results.

    All documents count.  Every task counts in a table of fixed size and passes
    on the places that half of SHARE of its documents have.  What it keeps back
    is less than that half, so no shingle that reaches SHARE among all documents is missed.
    """

    def count(rows):
        counts, seen = np.zeros(1 << PLACES, np.int32), 0
        for (text,) in rows:
            counts[places(hashes_of(text))] += 1
            seen += 1
        found = np.flatnonzero(counts >= max(1, seen * SHARE / 2))
        yield from zip(found.tolist(), counts[found].tolist())

    total = docs.count()
    least = max(COMMON, total * SHARE / 2)
    texts = docs.select("text").coalesce(max(1, total // COUNTED))
    counted = map_batches(texts, "place int, n int", count).groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = counted.groupBy((F.col("place") / 64).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits"))
    common = np.zeros(1 << PLACES - 6, np.int64)
    for word, bits in words.collect():  # at most as many rows as the map has words
        common[word] = bits
    return common.view(np.uint64)


def similar(first: Column, second: Column, hashes_of: Hashes, percent: int) -> Column:
    """Whether the sets of two texts reach the limit, compared in full."""

    def make():
        def compare(a, b):
            a, b = hashes_of(a), hashes_of(b)
            if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                return (False,)
            common = len(np.intersect1d(a, b, assume_unique=True))
            return (100 * common >= percent * (len(a) + len(b) - common) > 0,)

        return compare

    return per_text("similar boolean", make)(first, second)["similar"]


def verified(pairs: DataFrame, docs: DataFrame, hashes_of: Hashes, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar.

    Before texts are sent to the pairs, a bit map of fixed size rules out most
    documents that are in none; one that passes it by chance finds no partner.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).select((bit / 64).cast("int").alias("word"), (bit % 64).cast("int").alias("bit"))
    words = ids.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    wanted = docs.select("doc_id", "text").withColumn("word", (bit / 64).cast("int")).join(F.broadcast(words), "word")
    wanted = wanted.where(F.getbit("bits", (bit % 64).cast("int")) == 1)
    texts = [wanted.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    return pairs.join(texts[0], "a").join(texts[1], "b").where(similar(F.col("text_a"), F.col("text_b"), hashes_of, percent)).select("a", "b")


def met_pairs(groups: DataFrame, first: DataFrame, second: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that share a key but not a component, if their sketches leave it possible that they are similar.

    `groups` has key, node and component.  Each node's keys are dealt to a few parts, and it remembers the
    least key of each.  Two nodes that remember a common key meet under the least such key alone, others under
    every key that they share.  The more keys they share, the surer they meet once.
    """
    part = F.pmod(F.shiftright("key", 32), F.lit(PARTS))
    least = groups.groupBy("node").agg(F.array(*(F.min(F.when(part == i, F.col("key"))) for i in range(PARTS))).alias("least"))
    one = groups.toDF("key", "a", "component_a").join(first.join(least.toDF("a", "least_a"), "a"), "a")
    other = groups.toDF("key", "b", "component_b").join(second.join(least.toDF("b", "least_b"), "b"), "b")
    meeting = F.coalesce(F.array_min(F.array_intersect("least_a", "least_b")), "key")
    pairs = one.join(other, "key").where("a < b AND component_a <> component_b").where(bits_near(percent))
    return pairs.where(meeting == F.col("key")).select("a", "b")


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Each document's shingle count and component.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to.  NULL and empty texts have no shingles and link with nothing.  Rows
    with a NULL doc_id are left out; other columns aren't read.
    """
    return groups_of_sets(docs, partial(shingle_hashes, size=size), percent)


def groups_of_sets(docs: DataFrame, hashes_of: Hashes, percent: int) -> DataFrame:
    """The same for any kind of set that `hashes_of` makes of a text; n_shingles is its size."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")

    def sketch(rows):
        for doc_id, text in rows:
            hashes = hashes_of(text)
            same = np.bitwise_xor.reduce(hashes), (hashes * (hashes >> np.uint64(7))).sum(dtype=np.uint64)
            yield doc_id, len(hashes), np.array(same, np.uint64).tobytes(), bit_sketch(hashes)

    sketches = settled(map_batches(docs, "doc_id long, n_shingles long, same binary, bits array<long>", sketch))
    filled = sketches.where("n_shingles > 0")
    first, second = (
        filled.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"size_{side}"), *(F.col("bits")[i].alias(f"{side}{i}") for i in range(WORDS)))
        for side in "ab"
    )
    # Written before they are joined, so that Spark can split the join at a text that very many documents have.
    sets = settled(filled.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("node")))
    copies = settled(filled.join(sets, ["same", "n_shingles"]).where("doc_id > node").select("doc_id"))

    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, hashes_of))

    def keys(rows):
        for doc_id, text in rows:
            yield doc_id, segment_keys(hashes_of(text), common.value, percent)

    # Keys take more room than texts.  They are shuffled once and never written; only those that several sets have go on.
    keyed = map_batches(docs.join(copies, "doc_id", "left_anti"), "node long, keys array<long>", keys, size=1024)
    group = Window.partitionBy("key")
    shared = keyed.select("node", F.explode("keys").alias("key")).withColumns({"pivot": F.min("node").over(group), "nodes": F.count("*").over(group)})
    members = settled(shared.where("nodes > 1"))

    stars = members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    stars = settled(stars.join(first, "a").join(second, "b").where(bits_near(percent)).select("a", "b"))
    links = settled(verified(stars, docs, hashes_of, percent))
    components = connected_components(links)

    # What the pivots left open: documents that share a segment but not a component.
    number = F.col("key").bitwiseAND(2 * BANDS - 1)
    spare = F.array(*(F.lit(band(n, percent)[3]) for n in range(BANDS)))[(number % BANDS).cast("int")]
    placed = members.where("nodes > 2").join(components, "node", "left").select("key", "node", "pivot", F.coalesce("component", "node").alias("component"))
    mixed = settled(placed.select("key", "component").distinct().groupBy("key").agg(F.count("*").alias("parts")).where("parts > 1"))
    rank = F.row_number().over(Window.partitionBy("node", number).orderBy(F.desc("parts"), "key"))
    ranked = placed.join(mixed, "key").withColumn("rank", rank).where(F.col("rank") > spare).where("node <> pivot")
    open_groups = settled(ranked.select("key", "node", "component"))
    pairs = met_pairs(open_groups, first, second, percent).distinct()
    more = settled(verified(settled(pairs), docs, hashes_of, percent))
    components = connected_components(components.toDF("a", "b").unionByName(more))

    nodes = sets.join(components, "node", "left")
    # Written first, so that Spark can split the join at a text that very many documents have.
    placed = settled(nodes.select("same", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    return (
        sketches.select("doc_id", "n_shingles", "same")
        .join(placed, ["same", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents without all but the first, by doc_id, of each group of similar ones.

    Columns are unchanged.  Rows with a NULL doc_id stay.
    """
    dropped = similar_groups(docs, size, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
