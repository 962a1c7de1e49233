"""Finding stretches of a text that repeat themselves, such as looped phrases.

A run is a stretch of words in which words at a certain distance, its period,
are the same throughout, at least twice as long as the period.

Where a run with period q starts, the text from there and the text from q words
later agree for at least q words.  So the places in a text are put into classes of
places from which it agrees for a given number of words.  That number falls step by
step, as the classes are united along the sorted suffixes, from the longest common
prefix to the shortest.  Each class keeps its places in order.  When uniting two
classes makes two places neighbours, no closer place agrees as far.  If they also
are no further apart than the text from them agrees, they are the start of a run
and its first repeat, unless the run begins before.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column

from sensorlake.llm.rows import per_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")

Run = tuple[int, int, int]


def suffix_order(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted places of a text that agree with another one for `least` words, and for how many words each agrees with the next.

    Places are ranked by their first 1, 2, 4, ... words.  Those with a rank of
    their own drop out, so a text with few repeats takes few steps.
    """
    n, width, ranks = len(words), 1, []
    rank = np.searchsorted(np.sort(words), words).astype(np.int32)
    alive = np.arange(n)
    repeated = alive
    while True:
        ranks.append(np.append(rank, np.int32(-1)))
        counts = np.bincount(rank[alive], minlength=1)
        alive = alive[counts[rank[alive]] > 1]
        if width <= least:
            repeated = alive
        if not len(alive):
            break
        # A place's new rank is that of its group plus the number of places in the group that go before it.
        own, following = rank[alive].astype(np.int64), ranks[-1][np.minimum(alive + width, n)]
        keys = own * (n + 1) + following + 1
        order = np.argsort(keys, kind="stable")
        keys, own = keys[order], own[order]
        rank = rank.copy()
        rank[alive[order]] = own + np.searchsorted(keys, keys) - np.searchsorted(own, own)
        width *= 2
    places = repeated[np.argsort(rank[repeated])]
    left, right = places[:-1].copy(), places[1:].copy()
    agree = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = (ranks[level][left] == ranks[level][right]) & (left < n) & (right < n)
        step = same.astype(np.int64) << level
        agree += step
        left, right = np.minimum(left + step, n), np.minimum(right + step, n)
    return places, agree


def neighbours_made(places: np.ndarray, agree: np.ndarray, least: int) -> Iterator[Run]:
    """Pairs of places that become neighbours as classes are united, with the number of words for which the text from them agrees."""
    parent = list(range(len(places)))
    members = [[p] for p in places.tolist()]
    order = np.argsort(-agree, kind="stable")
    order = order[: np.count_nonzero(agree >= least)]
    for at, common in zip(order.tolist(), agree[order].tolist()):
        roots = []
        for node in (at, at + 1):
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            roots.append(node)
        small, large = sorted(roots, key=lambda root: len(members[root]))
        parent[small] = large
        kept, added = members[large], members[small]
        members[small] = []
        for i, place in enumerate(added):
            to = bisect(kept, place)
            if to and (i == 0 or kept[to - 1] != added[i - 1]):
                yield kept[to - 1], place, common
            if to < len(kept) and (i + 1 == len(added) or added[i + 1] > kept[to]):
                yield place, kept[to], common
            kept.insert(to, place)


def periodic_runs(words: np.ndarray, least: int = 12) -> list[Run]:
    """Start, length and smallest period of every run of at least `least` words, by start, then period."""
    half = -(-least // 2)
    places, agree = suffix_order(words, half)
    found = []
    for first, second, common in neighbours_made(places, agree, half):
        period = second - first
        if period <= common and period + common >= least and (first == 0 or words[first - 1] != words[second - 1]):
            found.append((first, period + common, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of_text(text: str | None, least: int) -> tuple[list[dict[str, int]], str]:
    words = WORD.findall(text or "")
    numbers: dict[str, int] = {}
    runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), least)
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [w for w, over in zip(words, np.cumsum(edges).tolist()) if not over]
    return [dict(zip(("start", "length", "period"), run)) for run in runs], " ".join(words)


def find_runs(text: Column, least: int = 12) -> Column:
    """A text's runs and what is left when each is cut to its first period.

    Returns a struct of runs, an array of start (a word's number, from 0), length
    and period in words, sorted by start, then period; and collapsed, the words
    that no run repeats, joined by spaces.  Words are separated by spaces, tabs
    and line ends.  A NULL, empty or short text has no runs.
    """
    kind = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return per_text(kind, lambda: lambda t: runs_of_text(t, least))(text)
