"""Token counts that follow edits without encoding the whole text again.

A tokenizer first splits a text into short pre-tokens and encodes each by
itself.  A document's pre-tokens are the leaves of a segment tree whose nodes
hold sums of characters and tokens.  An edit replaces the leaves it touches: the
text from just before it is split anew until a cut falls on the start of an
old leaf, from where on the old cuts hold.  Only what lies between is encoded
again, and only the sums above the changed leaves are updated.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from operator import add

import regex
from pyspark.sql import Column

from sensorlake.llm.rows import per_text
from sensorlake.llm.secret_scan import SPLIT_PATTERN, ranks_file, tokenizer

SPLIT = regex.compile(SPLIT_PATTERN)
REMEMBERED = 500_000


class TokenTree:
    """The pre-tokens of one text; `count` gives the number of tokens of a pre-token.

    A leaf may hold several pre-tokens after an edit, or none.
    """

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count = count
        self.leaves = SPLIT.findall(text)
        self.encoded = 0  # characters encoded again by edits
        self.size = 1 << max(len(self.leaves) - 1, 0).bit_length()
        self.characters = self._sums(list(map(len, self.leaves)))
        self.tokens = self._sums(list(map(count, self.leaves)))

    def _sums(self, values: list[int]) -> list[int]:
        """Node i holds the sum of nodes 2i and 2i + 1; the leaves come last."""
        levels = [values + [0] * (self.size - len(values))]
        while len(levels[-1]) > 1:
            levels.append(list(map(add, levels[-1][::2], levels[-1][1::2])))
        return [0, *(value for level in reversed(levels) for value in level)]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position >= start + self.characters[node]:
                start += self.characters[node]
                node += 1
        return node - self.size, start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.size
        more = len(text) - self.characters[node], tokens - self.tokens[node]
        while node:
            self.characters[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def edit(self, start: int, length: int, text: str) -> None:
        """Replace `length` characters from `start`; positions beyond the text mean its end."""
        total = self.characters[1]
        start = min(max(start, 0), total)
        end = min(start + max(length, 0), total)
        if not self.leaves:
            self.__init__(text, self.count)
            self.encoded = len(text)
            return
        # How a run of spaces is cut depends on the character after it, so the cut before its last space may move.
        first, at = self._find(max(start - 2, 0)) if total else (0, 0)
        head, last, read, reach = "", first, at, 8
        while True:
            # Take in the leaves that the edit touches and some more, to see where old and new cuts meet.
            while last < len(self.leaves) and (read <= end or reach):
                reach -= read > end and bool(self.leaves[last])
                head += self.leaves[last]
                read += len(self.leaves[last])
                last += 1
            new = head[: start - at] + text + head[end - at :]
            pieces = SPLIT.findall(new)
            cuts = {cut: i + 1 for i, cut in enumerate(accumulate(map(len, pieces)))}
            if last == len(self.leaves):
                kept, used = last, len(pieces)
                break
            # The last cut may still move with the text after it.
            starts = zip(range(first, last), accumulate(map(len, self.leaves[first:last]), initial=at))
            met = next(((leaf, cuts[cut]) for leaf, old in starts if old >= end and old > start and (cut := old - at + len(new) - len(head)) in cuts and cuts[cut] < len(pieces)), None)
            if met:
                kept, used = met
                break
            reach = 2 * (last - first)
        pieces = pieces[:used]
        self.encoded += sum(map(len, pieces))
        self._set(first, "".join(pieces), sum(map(self.count, pieces)))
        for leaf in range(first + 1, kept):
            if self.leaves[leaf]:
                self._set(leaf, "", 0)


def count_tokens_edited(text: Column, edits: Column, ranks_path: str | None = None) -> Column:
    """Token counts of a text before and after edits, as a struct.

    `edits` is an array of (start, length, text), each on the text that the ones
    before it left.  Fields: tokens_before, tokens_after, and chars_encoded, the
    characters that the edits had encoded again.  NULL texts, edits and fields
    of edits count as empty or zero.
    """
    path = ranks_file(ranks_path)
    known: dict[str, int] = {}

    def make():
        encoding = tokenizer(path)

        def count(piece: str) -> int:
            tokens = known.get(piece)
            if tokens is None:
                if len(known) > REMEMBERED:
                    known.clear()
                tokens = known[piece] = len(encoding.encode_ordinary(piece))
            return tokens

        def counts(text, edits):
            tree = TokenTree(text or "", count)
            before = tree.tokens[1]
            for edit in edits or ():
                if edit is not None:
                    tree.edit(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
            return before, tree.tokens[1], tree.encoded

        return counts

    return per_text("tokens_before long, tokens_after long, chars_encoded long", make)(text, edits)
