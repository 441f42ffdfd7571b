"""Secrets in texts: fixed patterns, and formats learned from what these find.

The certain finds are labelled credentials.  Written as kinds of characters
(digit, a-f, other letters ...), they form a prefix tree whose states carry how
often each symbol follows.  States that a Hoeffding bound can't tell apart are
merged, which leaves a small probabilistic automaton of credential formats.
Every other long token of the corpus is then scored: how much likelier it is
under the automaton than under the symbols' frequencies in ordinary tokens.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.spans import SPANS, free_of
from faresight.llm.storage import saved

KINDS = ("assign", "access", "hex", "format")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Kinds of characters: digits, a-f, g-z, A-F, G-Z, and signs.
_SYMBOLS = str.maketrans(
    {**{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdef"},
     **{c: "z" for c in "ghijklmnopqrstuvwxyz"}, **{c: "A" for c in "ABCDEF"},
     **{c: "Z" for c in "GHIJKLMNOPQRSTUVWXYZ"}, **{c: "/" for c in "+/_.=-"}})
SYMBOLS = "0azAZ/"
END = "$"
ALPHABET = len(SYMBOLS + END)


def as_format(token: str) -> str:
    """The kind of each character of a token."""
    return token.translate(_SYMBOLS)


def certain_spans(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, secret)`` by the fixed patterns, leftmost first within each kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]


def candidate_spans(text: Column) -> Column:
    """Certain spans and other long tokens with letters and digits; ``pattern`` is their format."""
    @F.pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            spans = certain_spans(t or "")
            rows = [{"kind": k, "start": a, "end": b, "base": True, "pattern": as_format(s)}
                    for k, a, b, s in spans]
            for m in _TOKEN.finditer(t or ""):
                form = as_format(m[0])
                if "0" in form and form.strip("0/") and free_of(spans, *m.span()):
                    rows.append({"kind": "format", "start": m.start(), "end": m.end(), "base": False,
                                 "pattern": form})
            out.append(rows)
        return pd.Series(out)
    return run(text)


class FormatAutomaton:
    """A probabilistic automaton: for each state, ``{symbol: [count, next state]}``."""

    def __init__(self, formats: list[tuple[str, int]], doubt: float = 0.05):
        """``formats`` with their counts; each is learned from its first symbol to its end."""
        self.edges: list[dict[str, list[int]]] = [{}]
        for form, n in formats:
            at = 0
            for symbol in form + END:
                if symbol not in self.edges[at]:
                    self.edges.append({})
                    self.edges[at][symbol] = [0, len(self.edges) - 1]
                edge = self.edges[at][symbol]
                edge[0] += n
                at = edge[1]
        self._width = math.sqrt(math.log(2 / doubt) / 2)
        self._merge_states()

    def _total(self, state: int) -> int:
        return sum(n for n, _ in self.edges[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Whether no symbol's share differs by more than chance, here and in what follows."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            na, nb = self._total(a), self._total(b)
            if not na or not nb:
                continue
            room = self._width * (na ** -0.5 + nb ** -0.5)
            for symbol in self.edges[a].keys() | self.edges[b].keys():
                x, y = self.edges[a].get(symbol, (0, -1)), self.edges[b].get(symbol, (0, -1))
                if abs(x[0] / na - y[0] / nb) > room:
                    return False
                if x[0] and y[0] and x[1] != y[1]:
                    todo.append((x[1], y[1]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Adds the counts of a subtree to the automaton from state ``into`` on."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            for symbol, (n, to) in self.edges[tree].items():
                if symbol in self.edges[into]:
                    self.edges[into][symbol][0] += n
                    todo.append((self.edges[into][symbol][1], to))
                else:
                    self.edges[into][symbol] = [n, to]

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            fringe = [(-e[0], s, symbol, e[1]) for s in kept for symbol, e in self.edges[s].items()
                      if e[1] not in kept]
            if not fringe:
                return
            _, source, symbol, state = min(fringe)
            for red in kept:
                if self._alike(red, state):
                    self.edges[source][symbol][1] = red
                    self._fold(red, state)
                    break
            else:
                kept.append(state)

    def log_likelihood(self, form: str) -> float:
        """Mean log-likelihood of a format's symbols and its end.

        Unseen symbols count as half a sighting; after one, all symbols are equally likely.
        """
        at, total = 0, 0.0
        for symbol in form + END:
            edges = self.edges[at] if at is not None else {}
            n, to = edges.get(symbol, (0, None))
            total += math.log((n + 0.5) / (sum(e[0] for e in edges.values()) + 0.5 * ALPHABET))
            at = to
        return total / (len(form) + 1)


def learn_formats(credentials: list[tuple[str, int]], ordinary: dict[str, int]):
    """``(score, threshold)``: nine of ten labelled credentials score above the threshold.

    ``ordinary`` has symbol counts, ends included, of tokens that are no certain credentials.
    A score is the gain in mean log-likelihood over them; it must be positive.
    """
    automaton = FormatAutomaton(credentials)
    total = sum(ordinary.values()) + ALPHABET
    chance = defaultdict(lambda: math.log(1 / total),
                         {s: math.log((n + 1) / total) for s, n in ordinary.items()})

    def score(form: str) -> float:
        return automaton.log_likelihood(form) - sum(chance[s] for s in form + END) / (len(form) + 1)

    known = sorted((score(form), n) for form, n in credentials)
    below, limit = sum(n for _, n in known) / 10, 0.0
    for value, n in known:
        below -= n
        if below < 0:
            limit = value
            break
    return score, max(limit, 0.0)


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 labelled: int = 2000, longest: int = 1000) -> DataFrame:
    """``(key, spans)`` for every row: certain secrets, and tokens in a learned credential format.

    The automaton learns from at most ``labelled`` distinct formats of up to
    ``longest`` symbols, drawn by hash; all tokens are scored whole.  Without a
    certain secret nothing is learned and nothing added.  A missing text has no
    spans.  Repeated rows stay, each with its own spans.
    """
    found = saved(docs.select(F.col(key).alias("key"), candidate_spans(F.col(text)).alias("spans")), "secrets")
    certain = F.filter("spans", lambda s: s["base"])
    each = found.select(F.explode("spans").alias("s")).select("s.*")
    known = [tuple(r) for r in each.filter(F.col("base") & (F.length("pattern") <= longest))
             .groupBy("pattern").count().orderBy(F.xxhash64("pattern"), "pattern").limit(labelled).collect()]
    if not known:
        return found.withColumn("spans", certain)
    counted = each.filter("not base").agg(F.count(F.lit(1)).alias(END), *[
        F.sum(F.length("pattern") - F.length(F.translate("pattern", c, ""))).alias(f"in {c}") for c in SYMBOLS]).first()
    score, limit = learn_formats(known, {END: counted[END]} | {c: counted[f"in {c}"] or 0 for c in SYMBOLS})

    @F.pandas_udf("array<boolean>")
    def likely(patterns: pd.Series) -> pd.Series:
        return pd.Series([[score(p) > limit for p in row] for row in patterns])

    extra = F.filter("spans", lambda s: ~s["base"])
    judged = F.arrays_zip(extra.alias("span"), likely(F.transform(extra, lambda s: s["pattern"])).alias("ok"))
    return (found.withColumn("judged", judged).select("key", F.concat(
        certain,
        F.transform(F.filter("judged", lambda j: j["ok"]), lambda j: j["span"])).alias("spans")))
