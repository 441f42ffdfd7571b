"""Token counts of byte-level BPE texts by a finite-state transducer.

The tokenizer first cuts a text into pieces (words with their space, numbers,
signs, white space) and then merges bytes within each piece.  Both steps are
compiled from the tokenizer's file.  The cutting becomes a deterministic
automaton over kinds of characters whose transitions tell where a piece begins.
The merging becomes a transducer whose states are tokens: it may go from one
token to the next if no merge would reach across their border, and each such
step emits one token.  One path alone reads a piece, so its steps are the
piece's count.  Counts of pieces met before are kept.

Texts are read in parallel chunks.  A chunk's effect is a map from the state
before it to the state after it.  Composing these maps from the first chunk on
gives each chunk's true entry state, so very long texts are cut like short ones.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters read in one chunk, and in one pass over joined texts.
CHUNK = 256
PASS_CHARS = 1 << 20
CACHED_PIECES = 1_000_000

# Kinds of characters.  What the cutting has to know about following characters is part of the kind.
BREAK, LETTER, NUMBER, SIGN = 0, 1, 2, 3
BLANK_BEFORE, SPACE_BEFORE, BLANK = 4, 5, 6  # white space before other text: any, or U+0020; else
UNKNOWN = 255
SHORT, LONG = 7, 8  # an apostrophe before s, t, m, d, and before re, ve, ll
# States: a piece must begin; within letters, numbers, signs; after a space that joins what follows;
# within white space; one or two letters before the end of a contraction.
BEGIN, IN_LETTERS, IN_NUMBERS, IN_SIGNS, JOIN, IN_BLANK, ONE_LEFT, TWO_LEFT = range(8)


def _transitions() -> np.ndarray:
    """``next state | 8 if a piece begins here`` for each state and kind."""
    table = np.zeros((8, 9), dtype=np.uint8)
    inside = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS}
    for state in range(8):
        for kind, own in inside.items():
            table[state, kind] = own | (0 if state in (own, JOIN) else 8)
        for kind, to in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
            table[state, kind] = IN_SIGNS if state in (IN_SIGNS, JOIN) else to | 8
        table[state, BLANK_BEFORE] = BEGIN | 8
        table[state, SPACE_BEFORE] = JOIN | 8
        table[state, BLANK] = IN_BLANK | (0 if state == IN_BLANK else 8)
        table[state, BREAK] = BEGIN
    table[TWO_LEFT, LETTER] = ONE_LEFT
    table[ONE_LEFT, LETTER] = BEGIN
    return table


TRANSITIONS = _transitions()


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin, given the kinds of all characters; reading starts at a text's start."""
    n = len(kinds)
    width = -(-n // CHUNK)
    padded = np.zeros(width * CHUNK, dtype=np.uint8)
    padded[:n] = kinds
    steps = np.ascontiguousarray(padded.reshape(width, CHUNK).T)
    # Each chunk is read from every state at once, until all of them have led to the same state.
    after = np.repeat(np.arange(8, dtype=np.uint8)[:, None], width, axis=1)
    at = 0
    while at < CHUNK and (after != after[0]).any():
        after = TRANSITIONS[after, steps[at]] & 7
        at += 1
    if at < CHUNK:
        one = after[0]
        for step in steps[at:]:
            one = TRANSITIONS[one, step] & 7
        after = np.broadcast_to(one, after.shape)
    entry = np.zeros(width, dtype=np.uint8)
    for i, to in enumerate(compose(after).T[:-1]):
        entry[i + 1] = to[BEGIN]
    starts = np.empty_like(steps)
    for i, step in enumerate(steps):
        move = TRANSITIONS[entry, step]
        starts[i], entry = move >> 3, move & 7
    return np.flatnonzero(starts.T.reshape(-1)[:n])


def compose(maps: np.ndarray) -> np.ndarray:
    """For each chunk the map over all chunks up to it: a parallel prefix scan over state maps.

    ``maps[s, i]`` is the state after chunk ``i`` if entered in state ``s``.
    """
    total, reach = maps.copy(), 1
    while reach < maps.shape[1]:
        earlier = total[:, :-reach]
        total = np.concatenate([total[:, :reach], np.take_along_axis(total[:, reach:], earlier, axis=0)], axis=1)
        reach *= 2
    return total


def _byte_signs() -> dict[int, str]:
    """The sign that stands for each byte in a byte-level file: itself if it is visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in visible else next(others)) for b in range(256)}


class PieceTransducer:
    """Token counts of single pieces, from the merges of a byte-level BPE file.

    Merges apply in the order of their ranks, so the outer symbols of a token
    exist from their own merge until the merge that takes them up.  Two tokens
    may stand side by side unless a merge joins two symbols at their border
    while both exist; of equal merges the left one comes first.
    """

    _NEVER = 1 << 30

    def __init__(self, merges: list[str] | list[list[str]]):
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self._signs = _byte_signs()
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        # For each token its outer symbols at either end, with the rank of the merge that takes them up.
        self._left = {sign: [(sign, self._NEVER)] for sign in self._signs.values()}
        self._right = dict(self._left)
        self._follows: dict[tuple[str, str], bool] = {}
        for rank, (a, b) in enumerate(pairs):
            token = a + b
            if token not in self._left and a in self._left and b in self._left and self._apart(a, b, rank):
                self._left[token] = self._taken_up(self._left[a], rank) + [(token, self._NEVER)]
                self._right[token] = self._taken_up(self._right[b], rank) + [(token, self._NEVER)]
        self._begun = {token[:n] for token in self._left for n in range(1, len(token))}

    @staticmethod
    def _taken_up(symbols: list[tuple[str, int]], rank: int) -> list[tuple[str, int]]:
        return symbols[:-1] + [(symbols[-1][0], rank)]

    def _apart(self, a: str, b: str, before: int) -> bool:
        """Whether no merge of a rank under ``before`` reaches across the border of tokens ``a`` and ``b``."""
        ranks = self._ranks
        for x, x_ends in self._right[a]:
            for y, y_ends in self._left[b]:
                rank = ranks.get((x, y), before)
                if rank < before and rank < x_ends and rank <= y_ends:
                    return False
        return True

    def count(self, piece: str) -> int:
        """Steps of the one path of tokens through ``piece``."""
        text = piece.encode().decode("latin-1").translate(self._signs)
        tokens, begun, follows = self._left, self._begun, self._follows
        if text in tokens:
            return 1
        n = len(text)
        last: list[str | None] = [None] * (n + 1)  # the token that ends here on the path to this place
        steps = [0] * (n + 1)
        for start in range(n):
            before, step = last[start], steps[start] + 1
            for end in range(start + 1, n + 1):
                token = text[start:end]
                if token in tokens and last[end] is None:
                    if before is None:
                        fits = True
                    elif (fits := follows.get((before, token))) is None:
                        fits = follows[before, token] = self._apart(before, token, self._NEVER)
                    if fits:
                        last[end], steps[end] = token, step
                if token not in begun:
                    break
        if len(follows) > CACHED_PIECES:
            follows.clear()
        return steps[n]


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level BPE file.

    The library itself only tells what kind of character each code point is.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._transducer = PieceTransducer(json.loads(definition)["model"]["merges"])
        added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self._added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self._kinds = np.full(0x110000, UNKNOWN, dtype=np.uint8)  # learned as characters are met
        self._counts: dict[str, int] = {}

    def _learn_kinds(self, points: np.ndarray) -> None:
        """Each code point's kind, as the library itself cuts it off from a letter, number or sign."""
        self._kinds[points] = BLANK
        for kind, before in ((LETTER, "a"), (NUMBER, "1"), (SIGN, ".")):
            probe = "".join(f"{before}{chr(p)}\n" for p in points)
            begins = np.zeros(len(probe) + 1, dtype=bool)
            begins[[a for _, (a, _) in self._library.pre_tokenizer.pre_tokenize_str(probe)]] = True
            self._kinds[points[~begins[1:-1:3]]] = kind

    def _kinds_in(self, text: str, breaks: np.ndarray) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        kinds = self._kinds[points]
        if (kinds == UNKNOWN).any():
            self._learn_kinds(np.unique(points[kinds == UNKNOWN]))
            kinds = self._kinds[points]
        kinds[breaks] = BREAK
        following = np.append(kinds[1:], BREAK)
        before_text = (kinds == BLANK) & (following != BLANK) & (following != BREAK)
        kinds[before_text] = np.where(points[before_text] == 32, SPACE_BEFORE, BLANK_BEFORE)
        for at in np.flatnonzero(points == 39):
            if text[at + 1:at + 2] in tuple("stmd"):
                kinds[at] = SHORT
            elif text[at + 1:at + 3] in ("re", "ve", "ll"):
                kinds[at] = LONG
        return kinds

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings within a text are one token, as is the library's default."""
        totals = [0] * len(texts)
        parts: list[str] = []
        owners: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            cut = self._added.split(text) if self._added and self._added.search(text) else [text]
            totals[i] += len(cut) - 1
            parts += cut
            owners += [i] * len(cut)
            size += len(text)
            if size >= PASS_CHARS or i == len(texts) - 1:
                for owner, n in zip(owners, self._count_parts(parts)):
                    totals[owner] += n
                parts, owners, size = [], [], 0
        return totals

    def _count_parts(self, parts: list[str]) -> list[int]:
        joined = "\n".join(parts) + "\n"
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        starts = piece_starts(self._kinds_in(joined, ends))
        stops = np.append(starts[1:], len(joined))
        last = np.searchsorted(ends, starts)  # a piece at a part's end stops before the break
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), np.minimum(stops, ends[last]).tolist())]
        known = self._counts
        if len(known) > CACHED_PIECES:
            known.clear()
        for piece in {p for p in pieces if p not in known}:
            known[piece] = self._transducer.count(piece)
        sums = np.concatenate(([0], np.cumsum([known[p] for p in pieces], dtype=np.int64)))
        upto = sums[np.searchsorted(starts, ends)]
        return np.diff(upto, prepend=0).tolist()


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_counts(text: Column, definition: str) -> Column:
    """Token counts of a text column; a missing or empty text has none.

    ``definition`` is the content of a byte-level BPE file of the tokenizers
    library.  Begin and end tokens are not added and nothing is cut off.
    """
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(definition).counts([t or "" for t in texts]), dtype="int64")
    return run(text)
