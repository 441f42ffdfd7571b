"""Benchmark passages in training documents, found by a prefix-filtered set join.

A window of benchmark words can only occur in a document that has all of the
window's shingles, so also its rarest one.  Shingles are counted over the whole
corpus, each window is joined by its rarest shingle alone, and windows with a
shingle that no document has are out.  Where a shingle meets, its place in the
window gives the only place the window can start in the document; if the window
fits between the document's ends there, its words are compared.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faresight.llm.storage import free_name, saved, text_batches, text_key

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: The filter that keeps most other shingles from leaving their task: 8 MB, whatever the benchmark.
FILTER_BITS = 1 << 26

_OTHER = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
_TO_BLANK = bytes.maketrans(_OTHER, b" " * len(_OTHER))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, a-z (A-Z count as such) and characters beyond ASCII, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_BLANK).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Signed 64-bit hashes of all runs of ``size`` words."""
    if len(words) < size:
        return np.empty(0, dtype=np.int64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b]) for a, b in
                     zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())],
                    dtype=np.uint64).view(np.int64)


def benchmark_windows(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``(window, n_words, items, shingles)``, one row per distinct window.

    An item of fewer than 13 words is one window; an item without words has
    none.  ``items`` are the sorted ids of the items with the window, as strings.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content in zip(batch["item"], batch["text"]):
                words = words_of(content)
                size = min(len(words), WINDOW_WORDS)
                hashes = shingle_hashes(words, min(size, SHINGLE_WORDS)) if words else []
                for at in range(len(words) - size + 1 if words else 0):
                    rows.append((b" ".join(words[at:at + size]).decode("utf-8", "replace"), size, name,
                                 hashes[at:at + size - min(size, SHINGLE_WORDS) + 1]))
            yield pd.DataFrame(rows, columns=["window", "n_words", "item", "shingles"])

    rows = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).mapInPandas(
        cut, "window string, n_words int, item string, shingles array<long>")
    return (rows.groupBy("window", "n_words", "shingles")
            .agg(F.sort_array(F.collect_set("item")).alias("items")))


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of ``hash``: at most a million words reach the driver."""
    place = F.pmod("hash", F.lit(FILTER_BITS))
    words = (hashes.select(F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"]
    return bits.view(np.uint64)


def _passing(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes.view(np.uint64) % np.uint64(FILTER_BITS)
    return np.flatnonzero(bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))


def _shingle_counts(spark: SparkSession, text: DataFrame, hashes: DataFrame, sizes: list[int]) -> DataFrame:
    """``(hash, occurrences)`` over all texts, for the hashes given and the few that pass like them."""
    bits = spark.sparkContext.broadcast(_filter_of(hashes))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty(0, dtype=np.int64)]
            for content in batch["text"]:
                words = words_of(content)
                for size in sizes:
                    all_ = shingle_hashes(words, size)
                    found.append(all_[_passing(all_, bits.value)])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"hash": values, "n": counts})

    return (text.mapInPandas(count, "hash long, n long")
            .groupBy("hash").agg(F.sum("n").alias("occurrences")))


def _marks(text: Column, bits, sizes: list[int]) -> Column:
    """Per text its words' number and, for each shingle that passes the filter, where and amid what."""
    @F.pandas_udf("n_words long, at array<int>, hash array<long>, around array<string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            words = words_of(content)
            at, hashes = [], []
            for size in sizes:
                all_ = shingle_hashes(words, size)
                hit = _passing(all_, bits.value)
                at += hit.tolist()
                hashes += all_[hit].tolist()
            around = [b" ".join(words[max(0, i - WINDOW_WORDS + 1):i + WINDOW_WORDS])
                      .decode("utf-8", "replace") for i in at]
            rows.append((len(words), at, hashes, around))
        return pd.DataFrame(rows, columns=["n_words", "at", "hash", "around"])
    return run(text)


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, content, n_words, n_hit, items)`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of any window, each once;
    ``items`` are the sorted ids, as strings, of items with occurring windows.
    ``content`` is a hash of the text, which tells rows with the same key apart.
    Missing texts have no words.  An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    text_batches(spark)
    windows = saved(benchmark_windows(items, item, item_text), "windows")
    sizes = [r[0] for r in windows.select(F.least("n_words", F.lit(SHINGLE_WORDS))).distinct().collect()]
    shingles = windows.select("window", F.posexplode("shingles").alias("offset", "hash"))
    counts = saved(_shingle_counts(spark, docs.select(F.col(text).alias("text")),
                                   shingles.select("hash").distinct(), sizes), "shingle-counts")
    # The rarest shingle of each window; a window with one that never occurs is left out.
    ranked = (shingles.join(counts, "hash", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("occurrences", F.lit(0)).alias("n"), "hash", "offset"))
                   .alias("rarest")).filter("rarest.n > 0"))
    prefixes = saved(windows.drop("shingles").join(ranked, "window")
                     .select("window", F.col("n_words").alias("length"), "items",
                             F.col("rarest.hash").alias("hash"), F.col("rarest.offset").alias("offset")),
                     "prefixes")
    bits = spark.sparkContext.broadcast(_filter_of(prefixes.select("hash").distinct()))
    marked = saved(docs.select(F.col(key).alias("key"), text_key(F.col(text)).alias("content"),
                               _marks(F.col(text), bits, sizes).alias("m"))
                   .select("key", "content", "m.*"), "marked")
    met = (marked.select("key", "content", "n_words",
                         F.explode(F.arrays_zip("at", "hash", "around")).alias("m"))
           .select("key", "content", "n_words", "m.*").join(prefixes, "hash")
           .withColumn("start", F.col("at") - F.col("offset"))
           .withColumn("end", F.col("start") + F.col("length"))
           .filter("start >= 0 and end <= n_words"))
    first = F.greatest(F.col("at") - (WINDOW_WORDS - 1), F.lit(0))
    same = F.array_join(F.slice(F.split("around", " "), F.col("start") - first + 1, F.col("length")),
                        " ") == F.col("window")
    hits = met.filter(same).groupBy("key", "content", "start", "end").agg(
        F.flatten(F.collect_set("items")).alias("items"))
    earlier = (Window.partitionBy("key", "content").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    by_text = (hits.withColumn("new", F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)))
               .groupBy("key", "content")
               .agg(F.sum("new").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
               .withColumnsRenamed({"key": "_key", "content": "_content"}))
    return (marked.select("key", "content", "n_words")
            .join(saved(by_text, "hits"), F.col("key").eqNullSafe(F.col("_key"))
                  & (F.col("content") == F.col("_content")), "left")
            .select("key", "content", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated(share_percent: int = 5) -> Column:
    """Whether hit words make up at least this share of a text's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= share_percent * F.col("n_words"))


def clean_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                    share_percent: int = 5) -> DataFrame:
    """The rows of ``docs`` that benchmark passages do not contaminate, columns unchanged."""
    bad = saved(benchmark_hits(docs, items, key, text).filter(contaminated(share_percent))
                .select("key", "content").distinct(), "contaminated")
    d = free_name(docs, "doc")
    return (docs.select(F.struct(*docs.columns).alias(d))
            .join(bad, F.col(f"{d}.{key}").eqNullSafe(F.col("key"))
                  & (text_key(F.col(f"{d}.{text}")) == F.col("content")), "left_anti").select(f"{d}.*"))
