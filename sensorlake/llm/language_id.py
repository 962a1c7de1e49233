"""Language identification by sparse multinomial logistic regression.

A text is a bag of hashed character n-grams (one to three characters, lower
case), weighted by log term frequency and inverse document frequency.  The
weights are learned with the follow-the-regularised-leader update and an
elastic-net penalty, so most stay at zero, and a temperature fitted on texts
kept aside turns scores into honest probabilities.

Document frequencies and language counts cover every labelled document; the
regression itself is fitted on about `per_language` documents of each language,
drawn by a hash of their ids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.grams import gram_hashes
from sensorlake.llm.rows import map_batches, per_text

BITS = 15
ORDERS = range(1, 4)
UNDETERMINED = "und"
NO_LANGUAGE = (UNDETERMINED, 0.0)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's character n-grams, ascending, and their counts."""
    counts = sum((np.bincount(hashes >> np.uint32(32 - BITS), minlength=1 << BITS) for hashes in gram_hashes(text.lower(), ORDERS)), np.zeros(1, np.int64))
    buckets = np.flatnonzero(counts)  # none of an empty text
    return buckets, counts[buckets]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return NO_LANGUAGE
        buckets, counts = gram_counts(text)
        scores = tf_idf(buckets, counts, self.idf) @ self.weights[buckets] + self.bias
        chances = softmax(scores / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[buckets]
    return values / (np.linalg.norm(values) or 1.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, seed: int = 7,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from rows of (buckets, values, class)."""
    lead = np.zeros(((1 << BITS) + 1, classes))  # the last row is the bias, which isn't penalised
    squares = np.zeros_like(lead)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        rate = (beta + np.sqrt(squares[at])) / alpha + l2
        return -np.sign(lead[at]) * np.maximum(np.abs(lead[at]) - l1, 0) / rate

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            buckets, values, label = rows[i]
            at = np.append(buckets, 1 << BITS)
            x = np.append(values, 1.0)
            now = weights(at)
            error = softmax(x @ now)
            error[label] -= 1
            gradient = np.outer(x, error)
            seen = squares[at]
            squares[at] += gradient**2
            lead[at] += gradient - (np.sqrt(squares[at]) - np.sqrt(seen)) / alpha * now
    learned = weights(slice(None))
    return learned[:-1], learned[-1]


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-aside labels are likeliest."""
    if not len(labels):
        return 1.0
    candidates = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in candidates]
    return float(candidates[int(np.argmin(losses))])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of the texts each n-gram bucket occurs."""

    def count(rows):
        found = np.zeros(1 << BITS, np.int64)
        for (text,) in rows:
            found[gram_counts(text)[0]] += 1
        for bucket in np.flatnonzero(found):
            yield int(bucket), int(found[bucket])

    sums = map_batches(texts.select("text"), "bucket int, docs long", count, size=1 << BITS).groupBy("bucket").agg(F.sum("docs").alias("docs"))
    frequencies = np.zeros(1 << BITS)
    for bucket, docs in sums.toLocalIterator():
        frequencies[bucket] = docs
    return frequencies


def fit_language_model(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from the rows of (doc_id, text, lang) whose text and lang aren't NULL."""
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(1 << BITS), np.zeros((1 << BITS, 0)), np.zeros(0), 1.0)
    idf = np.log((1 + sum(totals.values())) / (1 + document_frequencies(labelled))) + 1

    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, per_language / totals[lang])))
    drawn = labelled.where((F.xxhash64("doc_id", F.lit("fit")) % 1_000_000 + 1_000_000) % 1_000_000 < 1_000_000 * share[F.col("lang")])

    def make():
        def grams(text):
            buckets, counts = gram_counts(text)
            return buckets.astype("<i4").tobytes(), counts.astype("<i4").tobytes()

        return grams

    grams = per_text("buckets binary, counts binary", make)(F.col("text"))
    rows = []
    for lang, found in drawn.select("lang", grams.alias("grams")).orderBy("doc_id").collect():
        buckets = np.frombuffer(found["buckets"], "<i4")
        rows.append((buckets, tf_idf(buckets, np.frombuffer(found["counts"], "<i4"), idf), languages.index(lang)))
    aside, used = rows[::5], [row for i, row in enumerate(rows) if i % 5]
    weights, bias = train_ftrl(used or rows, len(languages))
    scores = np.array([values @ weights[buckets] + bias for buckets, values, _ in aside])
    return LanguageModel(languages, idf, weights, bias, calibrate(scores, np.array([label for *_, label in aside], int)))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """The likeliest language of a text and its probability, as a struct.

    NULL texts, texts without letters and a model without languages give
    'und' and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_text("lang_pred string, score double", lambda: shared.value.predict)(docs[text])


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents whose language is told with a probability of `least` or more, columns unchanged."""
    return docs.where(F.coalesce(predict_language(docs, model)["score"], F.lit(0.0)) >= least)
