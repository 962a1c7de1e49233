"""Finding secrets in texts by known patterns and by how badly they tokenize.

Three patterns catch assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Beyond them, characters are taken for a random string if a
tokenizer needs many tokens for them: natural words and names were frequent when
the vocabulary was made, random characters weren't.

Keys stand in paths and assignments, and contain punctuation themselves.  So each
run of key-like characters is split at punctuation, each part is scored by its
tokens and length, and the stretches of parts with the highest sums are judged.
The fewer characters a stretch has, the more tokens each of them must take.
Digests of known lengths, UUIDs and numbers are ruled out first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column

from sensorlake.llm.rows import per_text, remembered_in_stage

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the texts of this vocabulary are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Kind, pattern, group that must be long enough, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+(?<=[0-9a-f]{24})"), 0, 24),
)
RANDOM = "random"
KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM]
#: A stretch is random from this score on.  A part scores PER_TOKEN for each token, less its length, and loses
#: PLAIN if it is letters of one case, as most words are, and JOINT for each character between it and the part before.
#: Of 13,000 to 22,000 words each from English, German, French and Spanish program messages, at most 2 plain ones reach it.
LEAST_SCORE, PER_TOKEN, PLAIN, JOINT = 7.0, 2.5, 1.0, 2.0
#: Shorter runs can't reach the least score, even with a token for each character.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{5,}")
#: Digests (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512), UUIDs, numbers and code points; then any other part.
PART = re.compile(
    r"(?P<known>(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
    r"|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|0[xX][0-9a-fA-F]{1,16}|[uU][0-9a-fA-F]{4}|[0-9]+)(?![A-Za-z0-9]))|[A-Za-z0-9]+"
)
ONE_CASE = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+)\Z")
#: Longer parts are tokenized in pieces, as the time for one piece grows faster than its length.
PIECE = 400
#: Runs up to this length are remembered with their result, as words come again and again.
REMEMBERED = 40

Span = tuple[int, int, str]


@remembered_in_stage
def tokenizer(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def ranks_file(ranks_path: str | None) -> str:
    return ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def pattern_spans(text: str) -> list[Span]:
    found = [
        (*match.span(), kind)
        for kind, pattern, group, least in PATTERNS
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def random_stretches(run: str, count_tokens: Callable[[str], int]) -> list[tuple[int, int]]:
    """The stretches of a run's parts that score highest, if that is enough."""
    found, total, best, start, end, last = [], 0.0, 0.0, 0, 0, 0
    for part in PART.finditer(run):
        text = part[0]
        score = 0.0
        if not part["known"]:
            tokens = sum(count_tokens((" " if i == 0 else "") + text[i : i + PIECE]) for i in range(0, len(text), PIECE))
            score = PER_TOKEN * tokens - len(text) - PLAIN * bool(ONE_CASE.match(text))
        total -= JOINT * (part.start() - last)
        if total <= 0 or len(text) >= 32 and part["known"]:
            if best >= LEAST_SCORE:
                found.append((start, end))
            total, best, start = 0.0, 0.0, part.start()
        total += score
        last = part.end()
        if total > best:
            best, end = total, last
    return [*found, (start, end)] if best >= LEAST_SCORE else found


def random_spans(text: str, stretches: Callable[[str], list[tuple[int, int]]]) -> list[Span]:
    runs = {run: found for run in set(CANDIDATE.findall(text)) if (found := stretches(run))}
    if not runs:
        return []
    return [(m.start() + start, m.start() + end, RANDOM) for m in CANDIDATE.finditer(text) for start, end in runs.get(m[0], ())]


@remembered_in_stage
def stretch_finder(ranks_path: str) -> Callable[[str], list[tuple[int, int]]]:
    encoding = tokenizer(ranks_path)
    find = lambda run: random_stretches(run, lambda part: len(encoding.encode_ordinary(part)))
    remembered = lru_cache(maxsize=1 << 16)(find)
    return lambda run: (remembered if len(run) <= REMEMBERED else find)(run)


def secret_spans(text: str, stretches: Callable[[str], list[tuple[int, int]]]) -> list[Span]:
    """All spans by start; random strings only between those that a pattern matched."""
    known = pattern_spans(text)
    found, done = list(known), 0
    for start, end, _ in [*known, (len(text), len(text), "")]:
        if start > done:
            found += ((done + s, done + e, kind) for s, e, kind in random_spans(text[done:start], stretches))
        done = max(done, end)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(text: Column, ranks_path: str | None = None) -> Column:
    """The secrets of a text as an array of (start, end, kind).

    Positions are code points, the end is exclusive.  NULL counts as empty.
    """
    path = ranks_file(ranks_path)

    def make():
        stretches = stretch_finder(path)
        return lambda t: ([dict(zip(("start", "end", "kind"), s)) for s in secret_spans(t or "", stretches)],)

    return per_text("spans array<struct<start: int, end: int, kind: string>>", make)(text)["spans"]


def redact_secrets(text: Column, mark: str = "[SECRET]", ranks_path: str | None = None) -> Column:
    """The text with each secret replaced by a mark; NULL stays NULL."""
    path = ranks_file(ranks_path)

    def make():
        stretches = stretch_finder(path)

        def clean(t):
            if t is None:
                return (None,)
            parts, done = [], 0
            for start, end, _ in secret_spans(t, stretches):
                if start >= done:
                    parts += t[done:start], mark
                done = max(done, end)
            return ("".join(parts) + t[done:],)

        return clean

    return per_text("text string", make)(text)["text"]
