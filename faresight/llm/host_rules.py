"""Quality rules per document, tightened by what the rest of the document's host looks like.

Every document gets counts over its whole text and a ``severity``: how far its
worst measure lies against that rule's limit (above 1 breaks the rule).  Rule
breaks are added up by host.  A host's rate of broken rules is shrunk towards
the rate of all hosts with a beta prior fitted to the hosts themselves, so a
host with three documents is not judged on those three.  The host's verdict
then sets how much severity its documents may have.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.storage import free_name, saved, text_batches

SIGNALS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, severity double")


@dataclass(frozen=True)
class QualityLimits:
    """Limits per document and per host.

    Shares are of a document's words, except ``dup_lines`` (of its lines).
    A host is watched when its shrunk rate of rule breaks exceeds
    ``watch_rate``; its documents may then reach only ``watch_severity``.  The
    verdict is block when even the low end of its rate exceeds ``block_rate``.
    That tells that nearly all of the host is junk; its clean documents still
    pass, under the same limit as those of a watched host.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    symbols: float = 0.1
    shouted: float = 0.3
    exclamations: float = 0.2
    dup_lines: float = 0.5
    repeats: float = 0.5
    longest_mean_word: float = 25.0
    watch_rate: float = 0.3
    watch_severity: float = 0.7
    block_rate: float = 0.9


def measure(text: str | None, limits: QualityLimits = QualityLimits()) -> tuple:
    """The values of ``SIGNALS`` for one text.  A missing or empty text has no words."""
    if not text:
        return 0, 0, 0, 0, 0, 0.0
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    n = len(words)
    blank = sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    seen: set[str] = set()
    lines = dups = 0
    for line in text.split("\n"):
        if line.strip(" \t\v\f\r"):
            lines += 1
            dups += line in seen
            seen.add(line)
    repeated = _words_in_repeats(words)
    if not n:
        return 0, 0, symbols, dups, 0, 0.0
    shouted = sum(len(w) > 2 and w.isupper() for w in words)
    severity = max(symbols / n / limits.symbols,
                   shouted / n / limits.shouted,
                   text.count("!") / n / limits.exclamations,
                   dups / lines / limits.dup_lines,
                   repeated / n / limits.repeats,
                   (len(text) - blank) / n / limits.longest_mean_word)
    return n, len(text) - blank, symbols, dups, repeated, severity


def _words_in_repeats(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i:i + 3] = covered[j:j + 3] = b"\1\1\1"
    return sum(covered)


def signals(text: Column, limits: QualityLimits = QualityLimits()) -> Column:
    """``measure`` of a text column, as a struct."""
    @F.pandas_udf(SIGNALS)
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = [measure(t, limits) for t in texts]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SIGNALS.split(", ")])
    return run(text)


def base_failed(s: str, limits: QualityLimits) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((F.col(f"{s}.n_words") < limits.min_words)
            | (100 * F.col(f"{s}.n_repeat_words")
               > limits.max_repeat_percent * F.col(f"{s}.n_words")))


def host_verdicts(measured: DataFrame, host: str, s: str,
                  limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per host: ``host``, its ``documents`` and ``broken``, the shrunk ``rate``, ``verdict``.

    ``measured`` has the host column and the signals struct ``s``.  A missing
    host is a host of its own.  The prior's strength comes from how much the
    hosts' rates differ beyond chance; alike hosts shrink fully to the mean.
    """
    hosts = saved(measured.groupBy(F.col(host).alias("host"))
                  .agg(F.count(F.lit(1)).alias("documents"),
                       F.count_if(F.col(f"{s}.severity") > 1).alias("broken")), "hosts")
    rate = F.col("broken") / F.col("documents")
    n, k, hosts_n, squares = hosts.agg(
        F.sum("documents"), F.sum("broken"), F.count(F.lit(1)),
        F.sum(F.col("documents") * rate * rate)).first()
    mean = (k or 0) / n if n else 0.0
    spread = (squares / n - mean * mean - mean * (1 - mean) * hosts_n / n) if n else 0.0
    strength = mean * (1 - mean) / spread - 1 if spread > 0 else 1e6
    strength = min(max(strength, 2.0), 1e6)
    total = F.col("documents") + F.lit(strength)
    shrunk = (F.col("broken") + F.lit(mean * strength)) / total
    low = shrunk - 2 * F.sqrt(shrunk * (1 - shrunk) / total)
    verdict = (F.when(low > limits.block_rate, "block")
               .when(shrunk > limits.watch_rate, "watch").otherwise("pass"))
    return hosts.select("host", "documents", "broken", shrunk.alias("rate"),
                        verdict.alias("verdict"))


def judge(measured: DataFrame, hosts: DataFrame, host: str, s: str,
          limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Adds ``base_failed``, ``kept``, ``host_rate`` and ``host_verdict`` to measured documents."""
    allowed = F.when(F.col("verdict") == "pass", F.lit(1.0)).otherwise(F.lit(limits.watch_severity))
    narrow = hosts.select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"),
                          F.col("verdict").alias("host_verdict"), allowed.alias("_allowed"))
    failed = base_failed(s, limits)
    return (measured.join(narrow, measured[host].eqNullSafe(narrow["_host"]), "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col(f"{s}.severity") <= F.col("_allowed")))
            .drop("_host", "_allowed"))


def passing_documents(docs: DataFrame, text: str = "text", host: str = "source",
                      limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that their own measures and their host's verdict let pass, columns unchanged.

    Texts are measured twice, once for the hosts and once for the decision,
    which is cheaper than shuffling or storing them.  Documents without words
    never pass; repeated rows are judged alike; an empty table stays empty.
    """
    text_batches(docs.sparkSession)
    s = free_name(docs, "signals")
    measured = signals(F.col(text), limits)
    hosts = saved(host_verdicts(docs.select(host, measured.alias(s)), host, s, limits), "verdicts")
    plain = docs.select(F.struct(*docs.columns).alias("doc"), F.col(host).alias("host"),
                        measured.alias("signals"))
    return judge(plain, hosts, "host", "signals", limits).filter("kept").select("doc.*")
