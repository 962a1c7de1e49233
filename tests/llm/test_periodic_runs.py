"""Periodic runs of words, against a search over all periods."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least):
    """Every longest stretch with each period, unless a smaller period holds throughout."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period):
                stretch = words[start : start + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least", [1, 4, 12])
def test_runs_equal_a_search_over_all_periods(least):
    rng = random.Random(least)
    for _ in range(400):
        words = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(70))]
        if len(words) > 9:
            start, period = rng.randrange(len(words) - 5), rng.randrange(1, 9)
            words[start:] = [words[start + i % min(period, len(words) - start)] for i in range(len(words) - start)]
        assert periodic_runs(np.array(words, np.int64), least) == plain_runs(words, least)


def test_texts_are_cut_to_the_first_period(spark):
    loop, mixed = "a b c " * 5, "x " + "tick\ttock\n" * 7 + "y " + "no " * 12
    texts = [None, "", " \t ", "one", "a b " * 5, loop, mixed, loop]
    docs = spark.createDataFrame([(i, t, "runs") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = docs.select("doc_id", find_runs(F.col("text")).alias("found")).orderBy("doc_id").select("found.*").collect()
    assert [[tuple(run) for run in row.runs] for row in got] == [[], [], [], [], [], [(0, 15, 3)], [(1, 14, 2), (16, 12, 1)], [(0, 15, 3)]]
    assert [row.collapsed for row in got] == ["", "", "", "one", "a b a b a b a b a b", "a b c", "x tick tock y no", "a b c"]


def test_long_text_of_one_word():
    assert periodic_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]
