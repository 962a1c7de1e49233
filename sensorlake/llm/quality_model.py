"""A quality classifier on supervised subword embeddings.

Words and character n-grams have learned vectors, held in a hashed table.  A
document's vector is the mean of its words' and its n-grams' mean vectors, and
a softmax layer on top gives the chance of good quality.  Vectors and layer are
trained together by stochastic gradient descent.

As all is linear up to the softmax, each table row adds a fixed amount to a
document's score, so scoring only looks up and averages these amounts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.grams import gram_hashes
from sensorlake.llm.rows import per_text

BITS = 15
BUCKETS = 1 << BITS
SIZE = 12
ORDERS = range(2, 5)


def word_buckets(text: str) -> np.ndarray:
    """Table rows of a text's words in order; a word that only repeats the one before it counts as a repeat."""
    words = np.fromiter(map(zlib.crc32, text.encode("utf-8", "surrogatepass").split()), np.uint32)
    words[1:][words[1:] == words[:-1]] = 0
    return words >> np.uint32(32 - BITS)


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    for hashes in gram_hashes(text, ORDERS):
        yield (hashes >> np.uint32(32 - BITS)) + np.uint32(BUCKETS)


def bucket_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The table rows that a text uses, and each one's share of the document's vector."""
    words = np.bincount(word_buckets(text), minlength=2 * BUCKETS)
    grams = sum((np.bincount(found, minlength=2 * BUCKETS) for found in gram_buckets(text)), np.zeros(2 * BUCKETS, np.int64))
    shares = words / max(words.sum(), 1) / 2 + grams / max(grams.sum(), 1) / 2
    return np.flatnonzero(shares), shares[shares > 0]


def chance(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


@dataclass(frozen=True)
class QualityModel:
    amounts: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Chance of good quality; an empty text gets that of the model's bias alone."""
        words = self.amounts[word_buckets(text or "")]
        grams = [(self.amounts[found].sum(), len(found)) for found in gram_buckets(text or "")]
        return chance(self.bias + words.sum() / max(len(words), 1) / 2 + sum(s for s, _ in grams) / max(sum(n for _, n in grams), 1) / 2)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 5, rate: float = 2.0, seed: int = 5) -> QualityModel:
    """Gradient descent over rows of (table rows, their shares, label), one at a time, at a falling rate.

    For two classes the softmax layer comes down to one vector, the difference of the classes' vectors.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (2 * BUCKETS, SIZE))
    output = random.normal(0, 1, SIZE)
    good = (sum(label for *_, label in rows) + 1) / (len(rows) + 2)
    bias = float(np.log(good / (1 - good)))
    steps = [i for _ in range(epochs) for i in random.permutation(len(rows))]
    for step, i in enumerate(steps):
        at, shares, label = rows[i]
        mean = shares @ vectors[at]
        pull = rate * (1 - step / len(steps)) * (label - chance(bias + mean @ output))
        vectors[at] += np.outer(pull * shares / shares.max(initial=1e-9), output)
        output += pull * mean
        bias += 0.01 * pull
    return QualityModel(vectors @ output, bias)


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = 4000) -> QualityModel:
    """Learn from at most `most` labelled documents, drawn by a hash of their ids.

    `labels` has doc_id and quality, 1 for good and 0 for poor; rows with a
    NULL are left out.  Without any labelled text, every score is one half.
    """
    drawn = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id", F.lit("fit")), "doc_id").limit(most)

    def make():
        def features(text):
            at, shares = bucket_shares(text)
            return at.astype("<i4").tobytes(), shares.astype("<f4").tobytes()

        return features

    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")
    features = per_text("at binary, shares binary", make)(F.col("text"))
    rows = texts.select("quality", features.alias("f")).orderBy("doc_id").collect()
    return train([(np.frombuffer(f["at"], "<i4"), np.frombuffer(f["shares"], "<f4"), quality) for quality, f in rows])


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The chance, from 0 to 1, that a text is of good quality; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_text("score double", lambda: lambda t: (shared.value.score(t),))(docs[text])["score"]
