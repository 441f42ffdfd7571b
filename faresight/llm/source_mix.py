"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and this stream is
cut into blocks of equally many words.  The mix is a row of slots.  Slot
numbers with their bits reversed (van der Corput's points) fall evenly over the
unit interval, on which each source owns a stretch as long as its target share,
so every run of slots holds the sources in about their target proportions.  A
source's first slot takes its first block, the next slot the next, and from the
start again once the source is used up.

Everything is DataFrame expressions; only the number of sources, documents and
words reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faresight.llm.storage import free_name, saved, text_key

#: Slot numbers below 2^48 are reversed exactly and stay exact as doubles.
SLOT_BITS = 48


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources in order of their names, a missing name last.

    No source is used more than ``max_passes`` times.
    """

    weights: Sequence[int] = (1, 2, 3)
    max_passes: int = 3
    block_words: int = 256
    seed: int = 42


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """One row per source: ``source_no``, ``source``, ``source_size``, ``target``, ``low``, ``high``.

    Targets share all words by weight.  A source whose share exceeds
    ``max_passes`` times its size gets that much, and the rest is shared again
    among the others.  Sorted by words allowed per weight, the sources that meet
    their limit come first, so running sums find them.  ``low`` and ``high``
    bound the source's stretch of the unit interval.
    """
    sources = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    numbered = (sources.withColumn("source_no", F.row_number().over(by_name) - 1)
                .withColumn("weight", F.get(weights, F.col("source_no") % len(settings.weights)))
                .withColumn("most", F.col("source_size") * F.lit(float(settings.max_passes)))
                .withColumn("words", F.sum("source_size").over(every))
                .withColumn("weights", F.sum("weight").over(every)))
    share = ((F.col("words") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    limited = numbered.withColumn("full", share * F.col("weight") >= F.col("most"))
    taken = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("most")).otherwise(
        F.col("weight") * (F.col("words") - taken) / open_weight)
    placed = limited.withColumn("target", target)
    # Without any words all targets are 0 and no source owns a stretch.
    high = F.try_divide(F.sum("target").over(Window.orderBy("source_no")), F.sum("target").over(every))
    return (placed.withColumn("high", F.coalesce(high, F.lit(0.0)))
            .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
            .select("source_no", "source", "source_size", "target", "low", "high"))


def slot_schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``(slot, source_no, block)``: the source of each slot and its rank among that source's slots.

    Slots are ranked within parts of about as many slots as there are parts.
    """
    spark = sources.sparkSession
    part_slots = max(1, math.isqrt(slots))
    cells = 1 << max(2, math.ceil(math.log2(sources.count() + 1)) + 1)
    point = (F.conv(F.reverse(F.lpad(F.bin("id"), SLOT_BITS, "0")), 2, 10).cast("double")
             / F.lit(float(1 << SLOT_BITS)))
    points = (spark.range(slots).withColumn("point", point)
              .withColumn("cell", F.floor(F.col("point") * cells)))
    # A source meets a point only in the equal cells of the interval that it touches.
    stretches = (sources.filter("high > low")
                 .select("source_no", "low", "high", F.explode(F.sequence(
                     F.floor(F.col("low") * cells),
                     F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))).alias("cell")))
    drawn = (points.join(stretches, "cell").filter("low <= point and point < high")
             .select(F.col("id").alias("slot"), "source_no",
                     F.floor(F.col("id") / part_slots).alias("part")))
    before = (Window.partitionBy("source_no").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    parts = (drawn.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    within = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot"))
    return (drawn.join(parts, ["source_no", "part"])
            .select("slot", "source_no", (F.col("earlier") + within - 1).alias("block")))


def document_positions(sized: DataFrame, sources: DataFrame,
                       settings: MixSettings = MixSettings()) -> DataFrame:
    """``sized`` with its source's columns and ``start``, the document's place in its source's stream.

    The order is by a hash of the key.  Hash groups are summed first, so the
    largest source is numbered by many tasks.  There are as many groups as each
    has rows, so neither they nor their sums make a long window.
    """
    groups = max(1, math.isqrt(sized.count()))
    drawn = F.xxhash64(F.lit(settings.seed), "key", "content")
    rows = (sized.withColumnRenamed("source", "_source")
            .join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
            .withColumn("draw", drawn).withColumn("group", F.pmod("draw", F.lit(groups))))
    before = (Window.partitionBy("source_no").orderBy("group")
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = (rows.groupBy("source_no", "group").agg(F.sum("size").alias("n"))
              .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    upto = (Window.partitionBy("source_no", "group").orderBy("draw", "key", "content")
            .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("end", F.sum("size").over(upto)).join(totals, ["source_no", "group"])
            .withColumn("start", F.col("earlier") + F.col("end") - F.col("size"))
            .drop("draw", "group", "end", "earlier"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        settings: MixSettings = MixSettings()) -> tuple[DataFrame, DataFrame]:
    """The mix by document and by slot.

    The first table has every row of ``docs`` as ``key``, ``content`` (a hash of
    its text), ``size``, ``source_size``, ``target``, ``taken`` and
    ``first_slot``.  The second has ``slot``, ``source_no``, ``key``,
    ``content``, ``from_word`` and ``words``: what each slot takes of a document.

    A source's last block is cut where its target is reached, and a source short
    of slots by a block or two gets them after all others.  Documents without
    words are never taken.  Equal rows are separate documents.
    """
    sized = saved(docs.select(F.col(key).alias("key"), text_key(F.col(text)).alias("content"),
                              F.col(source).alias("source"), word_count(F.col(text)).alias("size")),
                  "sizes")
    sources = saved(source_targets(sized, settings), "targets")
    placed = saved(document_positions(sized, sources, settings), "positions")
    block = settings.block_words
    slots = math.ceil((sources.agg(F.sum("target")).first()[0] or 0) / block)
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    end = F.least(begin + F.col("size"), F.round("target").cast("long"))
    passes = (placed.filter("size > 0")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(settings.max_passes - 1))))
              .withColumn("begin", begin).withColumn("end", end).filter("begin < end"))
    taken_from = F.greatest(F.col("begin"), F.col("block") * block)
    pieces = (passes.withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block))))
              .select("source_no", "block", "start", "key", "content",
                      (taken_from - F.col("begin")).alias("from_word"),
                      (F.least(F.col("end"), (F.col("block") + 1) * block) - taken_from).alias("words")))
    schedule = slot_schedule(sources, slots)
    by_slot = saved(pieces.join(schedule, ["source_no", "block"], "left")
                    .withColumn("slot", F.coalesce("slot", F.lit(slots) + F.col("block"))), "mix")
    taken = (by_slot.groupBy("source_no", "start")
             .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot")))
    # Where a document with words starts is its own; documents without words share their place.
    with_words = placed.filter("size > 0").join(taken, ["source_no", "start"], "left")
    columns = ["key", "content", "size", "source_size", "target",
               F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"]
    without = (placed.filter("size = 0").withColumn("taken", F.lit(0))
               .withColumn("first_slot", F.lit(None).cast("long")))
    by_document = with_words.select(*columns).unionByName(without.select(*columns))
    return by_document, by_slot.select("slot", "source_no", "key", "content", "from_word", "words")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    settings: MixSettings = MixSettings()) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, to the nearest whole time.

    Rows that the mix does not take go; columns are unchanged.  Rows equal in
    key and text get the mean of what they are taken together.
    """
    by_document, _ = mix(docs, key, text, source, settings)
    times = saved(by_document.groupBy("key", "content")
                  .agg(F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int")
                       .alias("times")).filter("times > 0"), "times")
    d = free_name(docs, "doc")
    whole = docs.select(F.struct(*docs.columns).alias(d))
    return (whole.join(times, F.col(f"{d}.{key}").eqNullSafe(F.col("key"))
                       & (text_key(F.col(f"{d}.{text}")) == F.col("content")))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("times"))))
            .select(f"{d}.*"))
