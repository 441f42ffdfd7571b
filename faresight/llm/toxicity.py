"""Toxic documents, by abusive terms in any spelling close to a learned lexicon.

Terms are words and word beginnings that occur almost only in texts labelled
toxic.  They form a trie.  Its intersection with the Levenshtein automaton for
one edit is built state by state as words need it, so a word is read once,
however many terms there are, and most words end after a few characters.

A term weighs less where its surroundings show that someone is quoted.  How
much exact and misspelled, plain and quoted terms count is learned, too.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.personal_data import fit_logistic
from faresight.llm.storage import saved

WORD = re.compile(r"\w+")
#: Ends a term that is a whole word; terms without it are word beginnings.
WHOLE = "$"
SHORTEST, LONGEST = 4, 8
#: Words of reported speech, and marks that open or close a quotation.
REPORTING = frozenset("said says wrote writes quote quoted called calls word term sagte schrieb "
                      "zitat dijo escribió cita dit écrit citation".split())
MARKS = "\"“”„«»"
#: Characters before and after a term that are read for signs of a quotation.
AROUND = 40
CACHED_WORDS = 500_000


class TermAutomaton:
    """Tells whether a word is a term (2), within one edit of a longer one (1), or neither (0)."""

    def __init__(self, terms: list[str]):
        self._next: list[dict[str, int]] = [{}]
        self._ends: list[int] = [0]  # 1: a word beginning ends here, 2: a whole word does
        self._inexact: list[bool] = [False]  # whether terms that end here may be misspelled
        for term in terms:
            at = 0
            for c in term.rstrip(WHOLE):
                if c not in self._next[at]:
                    self._next[at][c] = len(self._next)
                    self._next.append({})
                    self._ends.append(0)
                    self._inexact.append(False)
                at = self._next[at][c]
            self._ends[at] |= 2 if term.endswith(WHOLE) else 1
            self._inexact[at] = len(term.rstrip(WHOLE)) > SHORTEST
        self._states: dict[frozenset, int] = {}
        self._members: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._start = self._state({(0, 0)})
        self._known: dict[str, int] = {}

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits), with those that a left-out letter leads to."""
        places |= {(to, 1) for node, edits in places if not edits for to in self._next[node].values()}
        key = frozenset(p for p in places if not p[1] or (p[0], 0) not in places)
        if key not in self._states:
            self._states[key] = len(self._members)
            self._members.append(key)
            self._moves.append({})
        return self._states[key]

    def _move(self, state: int, c: str) -> int:
        places = set()
        for node, edits in self._members[state]:
            if c in self._next[node]:
                places.add((self._next[node][c], edits))
            if not edits:
                places.add((node, 1))
                places |= {(to, 1) for to in self._next[node].values()}
        self._moves[state][c] = to = self._state(places)
        return to

    def _found(self, state: int, kind: int) -> int:
        return max((2 - edits for node, edits in self._members[state]
                    if self._ends[node] & kind and (not edits or self._inexact[node])), default=0)

    def match(self, word: str) -> int:
        known = self._known.get(word)
        if known is not None:
            return known
        state, best = self._start, 0
        for c in word:
            to = self._moves[state].get(c)
            state = self._move(state, c) if to is None else to
            if not self._members[state]:
                break
            best = max(best, self._found(state, 1))
            if best == 2:
                break
        else:
            best = max(best, self._found(state, 2))
        if len(self._known) >= CACHED_WORDS:
            self._known.clear()
        self._known[word] = best
        return best


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a term stands in or next to a quotation: marks on both sides, or a word of reporting."""
    before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
    if any(m in before for m in MARKS) and any(m in after for m in MARKS):
        return True
    return not REPORTING.isdisjoint(WORD.findall(before.lower())[-3:])


def term_counts(text: str | None, automaton: TermAutomaton) -> tuple[int, int, int, int]:
    """Exact plain, exact quoted, misspelled plain and misspelled quoted terms."""
    text = text or ""
    counts = [0, 0, 0, 0]
    match = automaton.match
    hits = {w for w in set(WORD.findall(text)) if match(w.lower())}
    if hits:
        for m in WORD.finditer(text):
            if m[0] in hits:
                counts[2 * (match(m[0].lower()) == 1) + quoted(text, *m.span())] += 1
    return tuple(counts)


def _terms_of(word: str) -> list[str]:
    """The whole word and its beginnings, as far as they are long enough for a term."""
    if len(word) < SHORTEST:
        return []
    return [word + WHOLE, *(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))]


def longest_alike(texts_with: dict[str, int]) -> list[str]:
    """Of terms that begin alike, the longest that nine tenths of the shortest one's texts have."""
    groups: dict[str, list[str]] = {}
    for term in sorted(texts_with, key=lambda t: (len(t), t)):
        word = term.rstrip(WHOLE)
        root = next((word[:n] for n in range(SHORTEST, len(word)) if word[:n] in groups), word)
        groups.setdefault(root, []).append(term)
    return sorted(max((t for t in terms if texts_with[t] >= 0.9 * texts_with[terms[0]]), key=len)
                  for terms in groups.values())


def learn_terms(labelled: DataFrame, purity: float = 0.95, support: float = 0.01) -> list[str]:
    """All terms of ``text`` that mark rows with ``toxic`` 1.

    A term must occur in a share ``support`` of the toxic texts (and in five), and
    ``purity`` of the texts with it must be toxic after weighing both labels
    equally.  It must also stand between as many different pairs of words, as
    near copies of one toxic text would make all of its words look toxic.
    Beginnings of four to eight letters count as terms; of terms that begin
    alike, the longest that nearly as many toxic texts have is taken.  As each
    term needs its share of the toxic texts, there are at most 1 / ``support``
    times as many as such a text has on average, however many texts there are.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {w.lower() for w in WORD.findall(text or "")}
                seen.update((t, toxic) for t in {t for w in words for t in _terms_of(w)})
            yield pd.DataFrame([(t, y, n) for (t, y), n in seen.items()], columns=["term", "toxic", "n"])

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [w for text in batch["text"] for w in ["", *WORD.findall((text or "").lower()), ""]]
            yield pd.DataFrame({(t, f"{a} {b}") for a, w, b in zip(words, words[1:], words[2:])
                                for t in _terms_of(w)}, columns=["term", "around"])

    texts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not texts.get(1) or not texts.get(0):
        return []
    least = max(5, support * texts[1])
    toxic = F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0))
    share = F.col("yes") / texts[1]
    varied = (labelled.filter("toxic = 1").select("text").mapInPandas(surroundings, "term string, around string")
              .distinct().groupBy("term").agg(F.count(F.lit(1)).alias("pairs")).filter(F.col("pairs") >= least))
    rows = (labelled.select("text", "toxic").mapInPandas(count, "term string, toxic int, n long")
            .groupBy("term").agg(toxic.alias("yes"), (F.sum("n") - toxic).alias("no"))
            .filter((F.col("yes") >= least) & (share / (share + (F.col("no") + 1) / texts[0]) >= purity))
            .join(varied, "term").collect())
    return longest_alike({r["term"]: r["yes"] for r in rows})


def _design(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(counts), 1)), np.log1p(counts), counts > 0], axis=1).astype(float)


@lru_cache(maxsize=2)
def _automaton(terms: tuple[str, ...]) -> TermAutomaton:
    return TermAutomaton([*terms])


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   most: int = 8000, seed: int = 42) -> DataFrame:
    """``(text, toxic)`` for about ``most`` labels, drawn by a hash of the key; all if there are fewer."""
    labels = labels.filter("toxic in (0, 1)").groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, labels.count()))
    drawn = labels.filter(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) < int(share * 1_000_000))
    return saved(docs.select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key)
                 .select("text", "toxic"), "labelled")


def toxicity_scores(labelled: DataFrame, text: Column) -> Column:
    """A score from 0 to 1 for a text column, learned from ``labelled`` (see ``labelled_texts``).

    Missing and empty texts score like texts without terms.  Without rows of
    both labels there is nothing to learn and every score is 0.
    """
    terms = tuple(learn_terms(labelled))

    def counts_of(texts: pd.Series) -> np.ndarray:
        automaton = _automaton(terms)
        return np.array([term_counts(t, automaton) for t in texts]).reshape(-1, 4)

    @F.pandas_udf("array<int>")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series(counts_of(texts).tolist())

    if not terms:
        return F.lit(0.0)
    kinds = labelled.groupBy(counts("text").alias("counts"), "toxic").count().toPandas()
    w = fit_logistic(_design(np.array(kinds["counts"].tolist())), kinds["toxic"].to_numpy(dtype=float),
                     kinds["count"].to_numpy(dtype=float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-np.clip(_design(counts_of(texts)) @ w, -30, 30))))
    return score(text)
