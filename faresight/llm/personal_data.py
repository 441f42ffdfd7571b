"""Personal data in texts, found by labelers whose reliability is estimated without labels.

Patterns find certain spans and looser candidates.  Three labelers vote for or
against each, or abstain: one checks the format, one looks parts up in short
public lists, one reads the words before the span.  How often the votes fall
together over the whole corpus tells, by expectation-maximisation, how reliable
each labeler is and how likely each candidate is personal data.  A logistic
classifier learns from these likelihoods and decides on every candidate.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.spans import SPANS, free_of
from faresight.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELT_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]+)+")
_USUAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9.-])")
#: Sixteen digits in fours; finds a card number that other numbers follow or precede.
_USUAL_CARD = re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")

#: Common top-level domains, first digits of card issuers, and reserved networks.
_DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu"}
_ISSUERS = set("3456")
_RESERVED = {"0", "127", "255"}
#: Words that introduce each kind of data, and words that introduce other numbers.
_CUES = {"email": ("mail", "contact", "write", "reach"), "ip": ("ip", "host", "server", "address"),
         "card": ("card", "visa", "credit", "pay"), "phone": ("phone", "tel", "call", "fax", "mobile")}
_OTHER_CUES = ("version", "isbn", "order", "invoice", "section", "figure")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, leftmost first within each kind.

    A match that fails its check (parts of an address up to 255; 14 to 19 digits
    with a right check digit; 10 to 15 digits) is dropped as a whole.
    """
    found = []
    if "@" in text:
        free = 0
        for m in _AT.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                free = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 13 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def _loose_spans(text: str, certain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    found: list[tuple[str, int, int]] = []
    tries = [("card", _CARD), ("card", _USUAL_CARD), ("phone", _USUAL_PHONE)]
    if "(at" in text or "[at" in text:
        tries.append(("email", _SPELT_EMAIL))
    for kind, pattern in tries:
        for m in pattern.finditer(text):
            if m.end() - m.start() > 9 and (kind != "card" or 14 <= len(_digits(m[0])) <= 19) \
                    and free_of(certain, *m.span()) and free_of(found, *m.span()):
                found.append((kind, *m.span()))
    return found


def votes(text: str, kind: str, start: int, end: int) -> str:
    """Three votes of ``+``, ``-`` or ``0`` (format, lists, context) and a digit for the span's length."""
    span = text[start:end]
    digits = _digits(span)
    if kind == "email":
        last = re.split(r"[. )\]]+", span)[-1].lower()
        shape, listed = "@" in span and last.isalpha(), last in _DOMAINS
    elif kind == "ip":
        parts = span.split(".")
        shape, listed = all(str(int(p[-3:])) == p for p in parts), parts[0] not in _RESERVED
    elif kind == "card":
        shape, listed = _luhn(digits), digits[0] in _ISSUERS
    else:
        shape, listed = span[0] == "+", len(set(digits)) > 3
    before = text[max(0, start - 40):start].lower()
    context = "+" if any(c in before for c in _CUES[kind]) else \
        "-" if any(c in before for c in _OTHER_CUES) else "0"
    return f"{'-+'[shape]}{'-+'[listed]}{context}{min(9, (end - start) // 4)}"


def candidate_spans(text: Column) -> Column:
    """All certain and loose spans of a text column, each with its votes; none for a missing text."""
    @F.pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            certain = certain_spans(t or "")
            loose = _loose_spans(t or "", certain)
            out.append([{"kind": k, "start": a, "end": b, "base": i < len(certain),
                         "pattern": k + votes(t, k, a, b)} for i, (k, a, b) in enumerate(certain + loose)])
        return pd.Series(out)
    return run(text)


def estimate(patterns: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """How likely each vote pattern is personal data, by expectation-maximisation over ``n`` spans each.

    Labelers are taken as independent given the truth, and start out as right
    in 8 of 10 votes.  Add-one counts keep rare votes from becoming certain.
    """
    n = patterns["n"].to_numpy(dtype=float)
    ballots = np.array([["-0+".index(v) for v in p[-4:-1]] for p in patterns["pattern"]])
    kind = pd.factorize(patterns["pattern"].str[:-4])[0]
    rates = np.tile(np.array([[0.7, 0.1, 0.2], [0.15, 0.1, 0.75]])[:, None], (1, 3, 1))
    share = np.full(kind.max() + 1, 0.5)
    for _ in range(rounds):
        seen = np.stack([np.prod([rates[y, j, ballots[:, j]] for j in range(3)], axis=0) for y in (0, 1)])
        joint = seen * np.stack([1 - share[kind], share[kind]])
        true = joint[1] / joint.sum(axis=0)
        for y, weight in enumerate((n * (1 - true), n * true)):
            for j in range(3):
                counts = np.bincount(ballots[:, j], weight, 3) + 1
                rates[y, j] = counts / counts.sum()
        share = (np.bincount(kind, n * true) + 1) / (np.bincount(kind, n) + 2)
    return true


def _features(patterns: pd.Series) -> np.ndarray:
    """One column a kind, each vote as -1, 0 or 1, and the length."""
    columns = [(patterns.str[:-4] == k).to_numpy(dtype=float) for k in KINDS]
    columns += [patterns.str[j].map({"-": -1.0, "0": 0.0, "+": 1.0}).to_numpy() for j in (-4, -3, -2)]
    return np.stack(columns + [patterns.str[-1].astype(float).to_numpy() / 9], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model for targets between 0 and 1, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (p - y)) + ridge * w
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   least: float = 0.9) -> DataFrame:
    """``(key, spans)`` for every row: its certain spans, and candidates the classifier gives ``least``.

    Only counts per vote pattern, a few hundred at most, reach the driver.
    """
    found = saved(docs.select(F.col(key).alias("key"), candidate_spans(F.col(text)).alias("spans")), "spans")
    patterns = (found.select(F.explode("spans.pattern").alias("pattern"))
                .groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).orderBy("pattern").toPandas())
    accepted: list[str] = []
    if len(patterns):
        x = _features(patterns["pattern"])
        w = fit_logistic(x, estimate(patterns), patterns["n"].to_numpy(dtype=float))
        accepted = patterns["pattern"][x @ w >= np.log(least / (1 - least))].tolist()
    accept = F.array(*map(F.lit, accepted)).cast("array<string>")
    return found.select("key", F.filter(
        "spans", lambda s: s["base"] | F.array_contains(accept, s["pattern"])).alias("spans"))
