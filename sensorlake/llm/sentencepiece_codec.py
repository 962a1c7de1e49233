"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search reads a text piece by piece of a bounded window.  For a position in
the window it keeps the last piece of the best path up to there, as a pointer
back to where that piece begins.  Once the paths to all positions that later
pieces could start from run through one common boundary, nothing that follows
can change what lies before it, and its ids are committed.  Memory thus follows
the longest piece, not the text.

In a byte-pair vocabulary, a path is valid if each pair of neighbours is just
what merging their joined text gives.  Exactly one path to each position is
valid, the one that merging the whole text would find, so the ids equal those
of the SentencePiece library.

Where no piece can cross a boundary (before spaces, line ends and most
punctuation), texts are cut beforehand, and the ids of short words remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import map_batches, per_text, remembered_in_stage

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
LONG_WORD = 64
REMEMBERED = 250_000
#: Tokenized documents that a task hands on at once.
TOGETHER = 256


class PieceCodec:
    """Encodes and decodes texts with a byte-pair SentencePiece model.

    The model must leave texts as they are (identity normalisation), put a
    space mark before a text and fall back to bytes for unknown characters.
    """

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        self.texts, self.ids, self.scores, self.byte_ids = [], {}, {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                piece = bytes((value,)).decode("utf-8", "surrogateescape")
            elif model.is_control(i):
                piece = ""
            elif not model.is_unknown(i):
                self.ids[piece], self.scores[piece] = [i], model.get_score(i)
            self.texts.append(piece.replace(SPACE, " "))
        self.longest = max(map(len, self.ids), default=1)
        self.word = re.compile(self._word_pattern())
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                sizes.setdefault(piece[-3:], {1, 2}).add(len(piece))
        #: By the last three characters of a text, the lengths of pieces that may end it.
        self.sizes = {end: tuple(sorted(found, reverse=True)) for end, found in sizes.items()}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.last: dict[str, str] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def _word_pattern(self) -> str:
        """Matches stretches of text between which no piece can reach over."""
        follows: dict[str, set[str]] = {chr(c): set() for c in range(128) if not chr(c).isalnum()}
        for piece in self.ids:
            for a, b in zip(piece, piece[1:]):
                if b in follows:
                    follows[b].add(a)
        cuts = set(follows)
        while joined := {c for c in cuts if follows[c] - cuts - {SPACE}}:
            cuts -= joined
        marks = "".join(map(re.escape, sorted(cuts)))
        return f"{SPACE}*[{marks}]*[^{SPACE}{marks}]+|{SPACE}*[{marks}]+|{SPACE}+"

    def merged(self, text: str) -> list[str]:
        """What merging the neighbours with the best-scored joined piece gives."""
        parts, nothing = list(text), float("-inf")
        while len(parts) > 1:
            scores = [self.scores.get(a + b, nothing) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == nothing:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        if len(self.fitting) > REMEMBERED:
            self.fitting.clear()
        self.fitting[left, right] = self.merged(left + right) == [left, right]
        return self.fitting[left, right]

    def last_piece(self, text: str) -> str:
        """The last piece of the only valid path through a short text."""
        piece = self.last.get(text)
        if piece is None:
            for size in self.sizes.get(text[-3:], (2, 1)):
                piece = text[-size:]
                if size == 1 or piece in self.ids:
                    before = text[:-size]
                    if not before:
                        break
                    pair = (self.last.get(before) or self.last_piece(before), piece)
                    if self.fitting[pair] if pair in self.fitting else self.fits(*pair):
                        break
            self.last[text] = piece
        return piece

    def path(self, text: str) -> list[str]:
        pieces = []
        while text:
            piece = self.last.get(text) or self.last_piece(text)
            pieces.append(piece)
            text = text[: -len(piece)]
        return pieces[::-1]

    def segment(self, stretches: Iterable[str]) -> Iterator[str]:
        """Pieces of a text that comes in stretches, given out once they are certain."""
        window = ""  # begins with the last committed piece, so that paths stay tied to it
        committed = 0
        for stretch in stretches:
            window += stretch
            ends = set(range(max(committed, len(window) - self.longest), len(window) + 1))
            while len(ends) > 1:  # follow the latest path back until all have met
                end = max(ends)
                ends.remove(end)
                ends.add(end - len(self.last_piece(window[:end])))
            if (met := ends.pop()) > committed:
                pieces = self.path(window[:met])
                yield from pieces[committed > 0 :]
                committed = len(pieces[-1])
                window = window[met - committed :]
                self.last.clear()  # prefixes of this window, which don't come again
        yield from self.path(window)[committed > 0 :]

    def _word_ids(self, word: str) -> list[int]:
        if len(self.last) > REMEMBERED:
            self.last.clear()
        pieces = self.path(word) if len(word) <= LONG_WORD else self.segment(word[i : i + LONG_WORD] for i in range(0, len(word), LONG_WORD))
        ids: list[int] = []
        for piece in pieces:
            ids += self.ids.get(piece) or map(self.byte_ids.get, piece.encode("utf-8", "replace"))
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        words = self.words
        for word in self.word.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            known = words.get(word)
            if known is None:
                known = tuple(self._word_ids(word))
                if len(word) <= LONG_WORD:
                    if len(words) > REMEMBERED:
                        words.clear()
                    words[word] = known
            ids += known
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        text = "".join(map(self.texts.__getitem__, ids))
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:]


@remembered_in_stage
def codec(model_path: str) -> PieceCodec:
    return PieceCodec(model_path)


def model_file(model_path: str | None) -> str:
    return model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(text: Column, model_path: str | None = None) -> Column:
    """The token ids of a text; NULL for NULL, no ids for an empty text."""
    path = model_file(model_path)

    def make():
        to_ids = codec(path).encode
        return lambda t: (None if t is None else to_ids(t),)

    return per_text("ids array<int>", make)(text)["ids"]


def decode(ids: Column, model_path: str | None = None) -> Column:
    """The text that the ids stand for; NULL for NULL."""
    path = model_file(model_path)

    def make():
        to_text = codec(path).decode
        return lambda i: (None if i is None else to_text(i),)

    return per_text("text string", make)(ids)["text"]


def tokenize_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Each document's token ids, their number, and the text decoded from them.

    Other columns are left out, so their names can't clash.  A NULL text has
    NULL ids and text and no tokens; an empty one has an empty list.  A space
    mark that is part of a text comes back as a space, as in the library.
    """
    path = model_file(model_path)

    def both(rows):
        pieces = codec(path)
        for doc_id, text in rows:
            ids = None if text is None else pieces.encode(text)
            yield doc_id, ids, len(ids or ()), None if ids is None else pieces.decode(ids)

    # Ids and decoded texts take more room than texts, so few are held at once.
    found = "token_ids array<int>, n_tokens int, decoded string"
    return map_batches(docs.select("doc_id", "text"), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {found}", both, size=TOGETHER)
