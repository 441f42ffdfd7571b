"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Documents that share most of their word shingles get fingerprints that differ
in few of 64 bits.  Distinct fingerprints meet under the Golay keys of
``golay``, where every pair within four bits shares a key; pairs are verified
and only enough links to keep each bucket's groups connected leave the task.
Groups are the connected components of these links.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faresight.llm.golay import MAX_BITS, fingerprint_keys
from faresight.llm.storage import free_name, saved, text_batches
from faresight.operators.density import connected_components

SEED = 42
#: Keys with at most this many fingerprints are compared pair by pair at once.
FEW = 8


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z count as a-z.  Words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle.  A bit is set if more than half of the
    shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        some = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """``fingerprint`` of a text column; the 64 bits are held in a signed long."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts],
                                  dtype=np.uint64).view(np.int64))
    return run(text)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 2048):
            some = prints[at:at + 2048]
            rows, keys = fingerprint_keys(some.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(some[rows])], ["key", "print"])


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(first, others)`` for each group of distinct fingerprints connected by near pairs.

    Breadth first: what a group has not reached yet shrinks with each step, so
    a bucket full of near copies takes few comparisons for each of them.
    """
    left = prints
    while len(left) > 1:
        first, edge, left = left[0], left[:1], left[1:]
        reached = []
        while len(edge) and len(left):
            near = np.zeros(len(left), dtype=bool)
            if len(edge) <= len(left):
                for x in edge:
                    open_ = np.flatnonzero(~near)
                    near[open_] = _near(left[open_], x, max_bits)
            else:
                for i, x in enumerate(left):
                    near[i] = _near(edge, x, max_bits).any()
            edge, left = left[near], left[~near]
            reached.append(edge)
        others = np.concatenate(reached) if reached else edge[:0]
        if len(others):
            yield int(first), others


def _bucket_links(max_bits: int):
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        """Links within whole buckets; both arrays are sorted by key."""
        edges = np.flatnonzero(np.diff(keys)) + 1
        starts, stops = np.append(0, edges), np.append(edges, len(keys))
        large = stops - starts > FEW
        src, dst = [], []
        few = np.repeat(~large, stops - starts)
        small_keys, small = keys[few], prints[few]
        for lag in range(1, FEW):
            hit = np.flatnonzero((small_keys[lag:] == small_keys[:-lag])
                                 & _near(small[lag:], small[:-lag], max_bits))
            src.append(small[hit])
            dst.append(small[hit + lag])
        for a, b in zip(starts[large], stops[large]):
            for first, others in spanning_links(prints[a:b], max_bits):
                src.append(np.full(len(others), first))
                dst.append(others)
        pairs = np.unique(np.stack([np.concatenate(src), np.concatenate(dst)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                          ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows from the last key's start on
        rows = 0
        for batch in batches:
            keys, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(keys):
                continue
            held.append((keys, prints))
            rows += len(keys)
            if keys[-1] == held[0][0][0] or rows < 200_000:
                continue
            keys, prints = (np.concatenate(x) for x in zip(*held))
            cut = np.searchsorted(keys, keys[-1])
            yield links(keys[:cut], prints[:cut])
            held, rows = [(keys[cut:], prints[cut:])], len(keys) - cut
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` links that connect all fingerprints of ``print`` within ``max_bits``.

    ``prints`` has distinct values.  A bucket is held in one task as bare
    8-byte fingerprints; copies of a document have been merged before.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    keyed = prints.select("print").mapInArrow(_with_keys, "key long, print long")
    return (keyed.repartition("key").sortWithinPartitions("key", "print")
            .mapInArrow(_bucket_links(max_bits), "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``(key, print, group_print, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key of the row's group, itself included;
    it is missing only if every key of the group is.  ``group_print``
    identifies the group in any case.  Missing, empty and word-free texts share
    fingerprint 0 and form a group with whatever lies near it.
    """
    text_batches(docs.sparkSession)
    rows = saved(docs.select(F.col(key).alias("key"),
                             fingerprints(F.col(text), shingle_words).alias("print")), "prints")
    prints = saved(rows.groupBy("print").agg(F.min("key").alias("first_key")), "distinct-prints")
    links = saved(fingerprint_links(prints, max_bits), "links")
    linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links).withColumnRenamed("id", "print")
    placed = (prints.join(groups, "print", "left")
              .select("print", F.coalesce("component", "print").alias("group_print"), "first_key"))
    # Written first: Spark can split a large group in a join of tables, not in one with an aggregation.
    placed = saved(placed, "placed")
    firsts = saved(placed.groupBy("group_print").agg(F.min("first_key").alias("component_id")), "firsts")
    labels = saved(placed.drop("first_key").join(firsts, "group_print"), "groups")
    return (rows.join(labels, "print", "left")
            .select(F.col("key").alias(key), "print", "group_print", "component_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest key.

    Rows that repeat a key, or lack one, are told apart by their fingerprint
    and text, so exactly one row stays.  Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words, max_bits)
    keys = groups.groupBy(F.col(key).alias("first_key")).agg(F.count(F.lit(1)).alias("rows"))
    firsts = (groups.filter(F.col(key).eqNullSafe(F.col("component_id"))).groupBy("group_print")
              .agg(F.min(F.col(key)).alias("first_key"), F.min("print").alias("first_print")).alias("f"))
    chosen = saved(firsts.join(keys.alias("k"), F.expr("f.first_key <=> k.first_key"))
                   .select("f.*", "k.rows"), "chosen")
    d = free_name(docs, "doc")
    whole = docs.select(F.struct(*docs.columns).alias(d))
    once = whole.join(chosen.filter("rows = 1"),
                      F.col(f"{d}.{key}").eqNullSafe(F.col("first_key")), "left_semi")
    # Only keys that occur more than once need their texts compared.
    again = (whole.join(chosen.filter("rows > 1"),
                        F.col(f"{d}.{key}").eqNullSafe(F.col("first_key")))
             .withColumn("print", fingerprints(F.col(f"{d}.{text}"), shingle_words))
             .filter("print = first_print")
             .withColumn("n", F.row_number().over(
                 Window.partitionBy("group_print").orderBy(F.col(f"{d}.{text}")))).filter("n = 1"))
    return once.select(f"{d}.*").unionByName(again.select(f"{d}.*"))
