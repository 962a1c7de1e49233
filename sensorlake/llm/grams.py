"""Hashes of the character n-grams of a text, made with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STRETCH = 1 << 20


def gram_hashes(text: str, orders: range) -> Iterator[np.ndarray]:
    """32-bit hashes of all n-grams of the given lengths, together for each stretch of text."""
    for start in range(0, len(text), STRETCH):
        part = text[start : start + STRETCH + orders[-1] - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        hashes, found = np.zeros(len(codes), np.uint32), []
        for n in range(1, orders[-1] + 1):
            size = min(STRETCH, len(codes) - n + 1)
            if size <= 0:
                break
            hashes = (hashes[:size] ^ codes[n - 1 : n - 1 + size]) * np.uint32(0x9E3779B1)
            if n in orders:
                found.append(hashes)
        if found:
            yield np.concatenate(found)
