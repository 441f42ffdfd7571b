"""Stretches of words that repeat with a fixed period, such as a phrase copied over and over.

A run is a stretch of words in which words one period apart are identical, which
holds at least two periods and can't be extended.  All texts of a batch are laid
end to end and searched together:

* Periods below 16 are found by comparing the words with themselves, shifted by
  each period in turn.
* Longer periods are taken scale by scale, each for periods of 2 to 4 times a
  gram of 8, 16, 32, ... words.  Of all grams that begin in a window, the one with
  the smallest number is kept.  Inside a run, windows one period apart hold the
  same grams and keep the same one, so equal kept grams at a distance of the
  scale are seeds.
* Grams that lie in a run of a much shorter period would be kept at every turn of
  it, so they take no part.  A longer run that consists of such grams only breaks
  off where the shorter run ends, and that place is its seed.

Seeds are extended to both sides by comparing grams of 2^k words, longest first.
A gram that occurs once in its text can't be in two places of a run, so only
repeated grams are numbered; ordinary prose has few, and most scales find nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Periods below this are scanned directly.
FIRST_GRAM = 8
LAGS = 2 * FIRST_GRAM
#: A run has at least this many words.
SHORTEST = 12
#: Texts are searched together up to about this many words.
WORDS_AT_ONCE = 1 << 19


def _numbered_grams(words: np.ndarray) -> list[np.ndarray]:
    """For each k, a number for the 2^k words that begin at each place; -1 if they occur once.

    The arrays end with one -1 more, so that the place after the last word may be looked up.
    """
    def repeated(at: np.ndarray, contents: np.ndarray) -> np.ndarray:
        numbers, _ = pd.factorize(contents)
        keep = np.bincount(numbers)[numbers] > 1 if len(numbers) else np.zeros(0, dtype=bool)
        grams = np.full(len(words) + 1, -1, dtype=np.int32)
        grams[at[keep]] = numbers[keep]
        return grams

    at = np.flatnonzero(words >= 0)
    levels = [repeated(at, words[at])]
    while True:
        last, size = levels[-1], 1 << (len(levels) - 1)
        at = np.flatnonzero(last >= 0)
        at = at[at + size < len(words)]
        at = at[last[at + size] >= 0]
        grams = repeated(at, last[at].astype(np.int64) << 32 | last[at + size])
        if not (grams >= 0).any():
            return levels
        levels.append(grams)


def _equal_words(levels: list[np.ndarray], i: np.ndarray, j: np.ndarray, forward: bool) -> np.ndarray:
    """How many words are equal from places ``i`` and ``j`` on, or before them; ``i < j``."""
    length = np.zeros(len(i), dtype=np.int64)
    end = len(levels[0]) - 1
    for k in reversed(range(len(levels))):
        if forward:
            a, b = i + length, np.minimum(j + length, end)
        else:
            a, b = i - length - (1 << k), j - length - (1 << k)
        same = (levels[k][a] == levels[k][b]) & (levels[k][a] >= 0) & (a >= 0)
        length += same.astype(np.int64) << k
    return length


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Rows ``start, end, period`` in order, each stretch once with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _short_periods(words: np.ndarray) -> np.ndarray:
    """Runs of periods below ``LAGS``; ``words`` that occur once are negative."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for period in range(1, min(LAGS, len(words))):
        at = np.flatnonzero((words[period:] == words[:-period]) & (words[period:] >= 0))
        if not len(at):
            continue
        breaks = np.flatnonzero(np.diff(at) > 1)
        start, last = at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]]
        end = last + 1 + period
        # The next scale must also know runs that are as long as its grams.
        long = (last + 1 - start >= period) & (end - start >= FIRST_GRAM)
        found.append(np.stack([start, end, np.full(len(start), period)], axis=1)[long])
    return _smallest_periods(np.concatenate(found))


def _kept_grams(grams: np.ndarray, size: int, runs: np.ndarray) -> np.ndarray:
    """Places of the grams with the smallest number in some window of ``size`` places.

    Grams within a run of at most a third of their length take no part.
    """
    inside = np.zeros(len(grams) + 1, dtype=np.int64)
    short = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    np.add.at(inside, short[:, 0], 1)
    np.add.at(inside, short[:, 1] - size + 1, -1)
    at = np.flatnonzero((grams >= 0) & (np.cumsum(inside)[:-1] == 0))
    none = np.iinfo(np.int64).max
    smallest = np.full(len(grams), none, dtype=np.int64)
    mixed = grams[at].astype(np.int64) * 0x5BD1E995 & 0x7FFFFFFF  # odd, so no two numbers meet
    smallest[at] = mixed << 32 | at
    width = 1
    while width < size and len(at):
        smallest[:-width] = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    return np.unique(smallest[smallest < none] & 0xFFFFFFFF)


def _seeds(grams: np.ndarray, size: int, runs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places 2 to 4 times ``size`` apart, at least one inside each run of such a period."""
    kept = _kept_grams(grams, size, runs)
    kept = kept[np.lexsort((kept, grams[kept]))]
    left, right = [], []
    for step in range(1, len(kept)):
        a, b = kept[:-step], kept[step:]
        near = (grams[a] == grams[b]) & (b - a < 4 * size)
        if not near.any():  # at most twelve steps, as equal grams kept are over size / 3 apart
            break
        near &= b - a >= 2 * size
        left.append(a[near])
        right.append(b[near])
    ends = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= 2 * size) & (runs[:, 1] < n)]
    count = np.minimum(ends[:, 1] - ends[:, 0], 4 * size - 1) - 2 * size + 1
    period = 2 * size + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(ends[:, 1], count)
    return np.concatenate([*left, at - period]), np.concatenate([*right, at])


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a row of numbered words, as rows ``start, end, period`` in that order.

    ``end`` is exclusive and ``period`` the smallest.  Negative numbers are equal to nothing.
    """
    levels = _numbered_grams(words)
    runs = _short_periods(levels[0][:-1])
    for k in range(FIRST_GRAM.bit_length() - 1, len(levels)):
        size = 1 << k
        i, j = _seeds(levels[k], size, runs, len(words))
        before = _equal_words(levels, i, j, forward=False)
        equal = before + _equal_words(levels, i, j, forward=True)
        period = j - i
        found = np.stack([i - before, i - before + equal + period, period], axis=1)
        runs = _smallest_periods(np.concatenate([runs, found[equal >= period]]))
    return runs[runs[:, 1] - runs[:, 0] >= SHORTEST]


def _analyse(texts: list[bytes]) -> list[tuple]:
    """Per text: word count, the runs' starts, lengths and periods, and the text without repeats."""
    split = [t.split() for t in texts]
    sizes = np.array([len(words) + 1 for words in split])  # one place parts the texts
    starts = np.cumsum(sizes) - sizes
    every = np.array([w for words in split for w in (*words, None)], dtype=object)
    numbers, distinct = pd.factorize(every)  # None becomes -1
    numbers = np.where(numbers < 0, -1, numbers + np.repeat(np.arange(len(texts)), sizes) * len(distinct))
    runs = find_runs(numbers)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    repeats = np.zeros(len(every) + 1, dtype=np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    rows = []
    for i, words in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]]
        if len(own):
            words = [w for w, keep in zip(words, kept[starts[i]:]) if keep]
        rows.append((len(split[i]), own[:, 0] - starts[i], own[:, 1] - own[:, 0], own[:, 2],
                     b" ".join(words).decode("utf-8", "surrogatepass")))
    return rows


_FOUND = "n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _runs_of(texts: pd.Series) -> pd.DataFrame:
    rows, batch, size = [], [], 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(batch[-1]) // 6
        if size >= WORDS_AT_ONCE:
            rows += _analyse(batch)
            batch, size = [], 0
    if batch:
        rows += _analyse(batch)
    return pd.DataFrame(rows, columns=["n_words", "starts", "lengths", "periods", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """The runs of a text, and the text with each run cut to its first period.

    A struct of ``n_words``, three arrays ``starts``, ``lengths`` and ``periods``
    (counted in words, by start, then period) and ``collapsed``, the words left,
    joined by one blank.  Words end at ASCII white space.  A missing, empty or
    blank text has no words and no runs.  Every text stands for itself, so
    repeated rows get equal results.
    """
    return F.pandas_udf(_runs_of, _FOUND)(text)
