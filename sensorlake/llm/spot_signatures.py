"""Document fingerprints from the words around common ones.

Function words such as "the" or "und" are spread evenly over natural text and
rare in menus and boilerplate.  At each of them a signature starts: the chain of
the next content words.  The set of a text's signatures is its fingerprint; it
changes little when a part of the text changes.

A fingerprint is a string of the set's size, then its signatures in ascending
order.  Fingerprints are compared by the Jaccard similarity of their sets.
Sizes alone bound it, so pairs that can't reach a wanted likeness are told
apart by the front of the string, without reading the signatures.

Near copies anywhere in a table are found by dealing the sets to partitions by
size, as sets of very different sizes can't be alike, and comparing only those of
a partition that agree in some part.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from sensorlake.llm.jaccard_join import groups_of_sets

CHAIN = 2
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Common function words of English, German, French and Spanish.
ANCHORS = frozenset(
    """a an and are as at be by for from in is it of on or that the this to was with
    als am an auf aus bei das dem den der des die ein eine für im in ist mit nicht sie und von zu
    au aux ce dans de des du elle en est et la le les ou par pas pour que qui sur un une
    al como con de del el en es la las lo los más no para por que se su un una y""".split()
)


@lru_cache(maxsize=400_000)
def word_code(word: str) -> int:
    """A word's hash, with the lowest bit set for anchors; 0 for marks without letters or digits."""
    from xxhash import xxh3_64_intdigest

    plain = "".join(filter(str.isalnum, word))
    return xxh3_64_intdigest(plain.encode("utf-8", "surrogatepass")) & ~1 | (plain in ANCHORS) if plain else 0


def signatures(text: str) -> np.ndarray:
    """Sorted distinct 32-bit signatures.

    A text with words but no anchor that content words follow has one
    signature, of all its characters; so has one without words, unless empty.
    """
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()
    codes = np.fromiter(map(word_code, words), np.uint64, len(words))
    codes = codes[codes > 0]
    anchor = (codes & np.uint64(1)).astype(bool)
    content = codes[~anchor]
    after = np.cumsum(~anchor)[anchor]  # position in `content` of the next content word
    chained = after + CHAIN <= len(content)
    marks, after = codes[anchor][chained], after[chained]
    for i in range(CHAIN):
        marks = (marks ^ content[after + i]) * MIX
        marks ^= marks >> np.uint64(29)
    if not len(marks) and text:
        marks = np.array([xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))], np.uint64)
    return np.unique((marks >> np.uint64(32)).astype("<u4"))


def fingerprint(text: str) -> str:
    found = signatures(text)
    return f"{len(found)}:{base64.b64encode(found.tobytes()).decode()}"


def likeness(first: str, second: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, or 0 if it is below `least`; 1 for two empty ones."""
    if first == second:
        return 1.0
    (size, marks), (other_size, other_marks) = first.split(":"), second.split(":")
    sizes = sorted((int(size), int(other_size)))
    if not sizes[0] or sizes[0] < least * sizes[1]:
        return 0.0
    sets = [np.frombuffer(base64.b64decode(m), "<u4") for m in (marks, other_marks)]
    common = len(np.intersect1d(*sets, assume_unique=True))
    found = common / (sum(sizes) - common)
    return found if found >= least else 0.0


def compare_in_order(rows: Iterator[tuple[str, str, str]]) -> Iterator[tuple[str, str, float, float]]:
    """Fingerprints of texts, of other versions of them, and how alike they are.

    `rows` has a text, its other version and the text to hold it against next.
    Gives both fingerprints, their likeness, and that to the next text.  The
    last few fingerprints are kept, as the next text is often the next row's.
    """
    recent = lru_cache(maxsize=4)(fingerprint)
    for text, other, following in rows:
        own, changed = recent(text), fingerprint(other)
        yield own, changed, likeness(own, changed), likeness(own, recent(following))


def signature_hashes(text: str | None) -> np.ndarray:
    """The signatures as sorted 64-bit hashes, different ones for different signatures."""
    marks = (signatures(text or "").astype(np.uint64) + np.uint64(1)) * MIX
    marks ^= marks >> np.uint64(32)
    return np.sort(marks * MIX)


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Each document's group of texts with fingerprints that are at least `percent` alike.

    Returns doc_id, n_signatures and group_id, the smallest doc_id that such
    likenesses lead to, its own if there is none.  NULL and empty texts have no
    signatures and are like nothing.  Rows with a NULL doc_id are left out; other
    columns aren't read.
    """
    return groups_of_sets(docs, signature_hashes, percent).toDF("doc_id", "n_signatures", "group_id")
