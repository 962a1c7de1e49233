"""Mixing documents from a tree of sources to target weights.

The token budget starts at the root and goes down the levels of the tree, for
instance domain, language and source.  Each node's budget is shared among its
children by weight; what a child can't use, as it has too few tokens, goes to
its siblings first, and only what all of them can't use goes back up.

A leaf's documents come in epochs, each in an order of its own that follows
from the seed.  The leaf gets whole epochs while its budget lasts, and of the
next one the documents up to the last that still fits.

All is done with DataFrame operations.  The order within an epoch is that of a
hash, so the place where a leaf's last epoch ends is found from sums over
ranges of the hash, and no task needs all documents of a leaf.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.rows import settled

LEVELS = ("domain", "lang", "source")
Weights = dict[str, dict[str, float]]


def join_same(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join where all the columns are equal, NULL being a value; they appear once."""
    named = {c: f"{c} (right)" for c in columns}
    condition = reduce(and_, (F.col(f"`{c}`").eqNullSafe(F.col(f"`{other}`")) for c, other in named.items()))
    return left.join(right.withColumnsRenamed(named), condition, how).drop(*named.values())


def weight(level: str, weights: Weights) -> Column:
    """A node's weight among its siblings; 1 for those that aren't listed."""
    listed = [F.lit(x) for value, w in weights.get(level, {}).items() for x in (value, max(0.0, float(w)))]
    return F.coalesce(F.create_map(*listed)[F.col(level)], F.lit(1.0)) if listed else F.lit(1.0)


def leaf_budgets(supply: DataFrame, levels: list[str], weights: Weights, total: float, epochs: int) -> DataFrame:
    """Each leaf's tokens and its budget.

    `supply` has the levels' columns and `tokens`, one row per leaf.  A child's
    budget is the smaller of what it can use and its weight times a rate that is
    the same for all siblings.  With the children in order of what they can use
    per unit of weight, the rate is the largest that sharing the rest of the
    budget among the rest of the children gives.
    """
    open_ = reduce(and_, (weight(level, weights) > 0 for level in levels))
    leaves = supply.withColumn("room", F.when(open_, F.col("tokens") * F.lit(float(epochs))).otherwise(0.0))
    budgets = None
    for depth, level in enumerate(levels):
        parents, nodes = levels[:depth], levels[: depth + 1]
        children = leaves.groupBy(*nodes).agg(F.sum("room").alias("room")).withColumn("weight", F.greatest(weight(level, weights), F.lit(1e-12)))
        siblings = Window.partitionBy(*parents)
        by_need = siblings.orderBy(F.col("room") / F.col("weight"), level)
        if budgets is None:
            joined = children.withColumn("budget", F.least(F.lit(total), F.sum("room").over(siblings)))
        else:
            joined = join_same(children, budgets, parents)
        used = F.coalesce(F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        rated = joined.withColumn("rate", (F.col("budget") - used) / rest)
        rate = F.max("rate").over(siblings)
        budgets = rated.select(*nodes, F.greatest(F.least("room", F.col("weight") * rate), F.lit(0.0)).alias("budget"))
    return join_same(leaves, budgets, levels).select(*levels, "tokens", "budget")


def mix(docs: DataFrame, share: float, weights: Weights, levels: tuple[str, ...] = LEVELS, epochs: int = 1, seed: int = 0) -> DataFrame:
    """How often each chosen document is used.

    `docs` has doc_id, tokens and the levels' columns.  The budget is `share` of
    all tokens.  Returns doc_id, the levels, tokens and copies; documents that
    aren't chosen are left out, and so are those without tokens.  NULL is a node
    like any other.  Rows with equal doc_id of a leaf are chosen together.
    """
    levels = list(levels)
    docs = settled(docs.select("doc_id", *levels, F.col("tokens").cast("long").alias("tokens")).where("tokens > 0"))
    supply = settled(docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    total = supply.agg(F.coalesce(F.sum("tokens"), F.lit(0)) * share).first()[0]
    leaves = leaf_budgets(supply, levels, weights, float(total), epochs)
    # Budgets are sums of fractions; the millionth of a token keeps rounding from ending an epoch early.
    leaves = leaves.withColumn("whole", F.floor((F.col("budget") + 1e-6) / F.col("tokens"))).withColumn("left", F.col("budget") + 1e-6 - F.col("whole") * F.col("tokens"))
    leaves = settled(leaves.select(*levels, "whole", "left"))

    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    placed = join_same(docs, leaves, levels).withColumn("place", place)
    placed = placed.withColumn("range", F.shiftright("place", 56)).withColumn("part", F.shiftright("place", 48))

    parts = settled(placed.groupBy(*levels, "left", "range", "part").agg(F.sum("tokens").alias("tokens")))
    ranges = running(parts.groupBy(*levels, "left", "range").agg(F.sum("tokens").alias("tokens")), levels, "range")
    ended = ranges.where("start <= left AND left < start + tokens").select(*levels, "range", (F.col("left") - F.col("start")).alias("left"))
    within = join_same(parts.drop("left"), ended, [*levels, "range"])
    ended = running(within, levels, "part").where("start <= left AND left < start + tokens").select(*levels, "part", (F.col("left") - F.col("start")).alias("left"))
    last = join_same(placed.drop("left"), ended, [*levels, "part"])
    so_far = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("place"))
    ends = last.withColumn("so_far", so_far).where("so_far > left").groupBy(*levels).agg(F.min("place").alias("end"))

    copies = F.col("whole") + F.coalesce((F.col("place") < F.col("end")).cast("int"), F.lit(0))
    return join_same(placed, ends, levels, "left").select("doc_id", *levels, "tokens", copies.cast("int").alias("copies")).where("copies > 0")


def running(sums: DataFrame, levels: list[str], order: str) -> DataFrame:
    """With `start`, the tokens of the leaf's ranges before this one."""
    before = Window.partitionBy(*levels).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def text_form(text: Column) -> Column:
    """The domain of a text by its length: short, article or long."""
    return F.when(F.length(text) < 1_000, "short").when(F.length(text) < 10_000, "article").otherwise("long")


def with_levels(docs: DataFrame) -> DataFrame:
    """What mixing needs of documents without a domain column: words as tokens, the form of the text as domain."""
    return docs.select("doc_id", text_form(F.col("text")).alias("domain"), "lang", "source", word_count(F.col("text")).alias("tokens"))


def keep_mixed(docs: DataFrame, share: float, weights: Weights, seed: int = 0) -> DataFrame:
    """The documents that mixing without repeats chooses, columns unchanged.

    As in `mix`, rows with equal doc_id are chosen together within a leaf, and
    NULL is a doc_id like any other.
    """
    chosen = mix(with_levels(docs), share, weights, seed=seed).select("doc_id", F.col("domain").alias("text form"), "lang", "source")
    filled = docs.where(F.col("text").rlike(r"\S")).withColumn("text form", text_form(F.col("text")))
    return join_same(filled, chosen, ["doc_id", "text form", "lang", "source"], "left_semi").select(docs.columns)
