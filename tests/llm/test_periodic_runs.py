"""Periodic runs against a search of every period.  All word rows here are made up."""

import random

import pandas as pd
from pyspark.sql import functions as F

from faresight.llm import periodic_runs
from faresight.llm.periodic_runs import SHORTEST


def runs_of_every_period(words):
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start >= max(period, SHORTEST - period):
                    best.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in best.items())


def _made_up(rng, kind):
    n = rng.randint(0, 300)
    if kind == 0:  # few distinct words, so runs overlap
        return [rng.choice("ab") for _ in range(n)]
    if kind == 1:  # runs inside runs
        short, long = ["a"], ["a", "b"]
        while len(long) < n:
            short, long = long, long + short
        return long[:n]
    if kind == 2:  # a long period that consists of much shorter ones
        part = ["a"] * rng.randint(1, 60) + ["b"] + ["a"] * rng.randint(0, 60)
        return (part * 4)[:n]
    if kind == 3:  # a long period between other words
        part = [str(rng.randrange(40)) for _ in range(rng.randint(1, 90))]
        return ["x", "y"] * rng.randint(0, 9) + (part * 5)[:n] + ["z"]
    return [str(rng.randrange(500)) for _ in range(n)]


def test_all_runs_are_found(spark):
    rng = random.Random(3)
    rows = [(i, _made_up(rng, i % 5)) for i in range(600)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id int, text string")
    found = {r["doc_id"]: r["runs"] for r in docs.select(
        "doc_id", periodic_runs.periodic_runs(F.col("text")).alias("runs")).collect()}
    for i, words in rows:
        runs = found[i]
        assert list(zip(runs["starts"], runs["lengths"], runs["periods"])) == runs_of_every_period(words)
        repeated = {at for start, length, period in runs_of_every_period(words)
                    for at in range(start + period, start + length)}
        assert runs["collapsed"] == " ".join(w for at, w in enumerate(words) if at not in repeated)
        assert runs["n_words"] == len(words)


def test_texts_of_a_batch_stay_apart():
    phrase = b"one two three "
    alone = periodic_runs._analyse([phrase * 2, phrase * 2, phrase * 4])
    assert [len(row[1]) for row in alone] == [0, 0, 1]


def test_batches_end_with_any_text():
    long = "one two three four " * (periodic_runs.WORDS_AT_ONCE // 3)
    for texts in ([long], [long, None], ["", long], []):
        found = periodic_runs._runs_of(pd.Series(texts, dtype=object))
        assert found["collapsed"].tolist() == ["one two three four" if t else "" for t in texts]


def test_odd_documents(odd_docs, no_docs):
    found = odd_docs.select("doc_id", "text", periodic_runs.periodic_runs(F.col("text")).alias("r")).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        words = (row["text"] or "").split()
        assert row["r"]["n_words"] == len(words)
        assert row["r"]["collapsed"] == " ".join(words)  # prose without runs
    assert no_docs.select(periodic_runs.periodic_runs(F.col("text"))).count() == 0
