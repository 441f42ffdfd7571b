"""Distributed building blocks: shared scratch folder, global positions, exact quantiles.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer on one task.  ``exact_quantiles`` instead range-partitions the
distinct values, counts them per partition, and turns partition totals (one
small row per partition) into offsets, so no task ever holds more than its own
range.  ``with_positions`` numbers rows in a global order the same way, without
an unpartitioned window over the rows.  The offsets are a small table that is
joined, so the plan's size does not depend on the number of partitions.
"""

from __future__ import annotations

import math
import os
import tempfile
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    Lineage is cut with ``checkpoint()`` into this folder.  When no folder is
    configured and Spark runs in local mode, a fresh private folder is made and
    registered; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        folder = tempfile.mkdtemp(prefix="faresight-checkpoints-")
        sc.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, name: str) -> str:
    """A folder for an export that stays the same from run to run, so reruns replace it.

    It lies beside the checkpoints, in the folder that ``spark.checkpoint.dir``
    names; only where that is unset, as in local trials, under the session's own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    return os.path.join(base.rstrip("/"), "exports", name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` as a reliable checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _partitions_for(spark: SparkSession, parts: int | None) -> int:
    if parts:
        return parts
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position",
                   parts: int | None = None) -> DataFrame:
    """Adds a 0-based position in ascending ``order`` (which must be a total order).

    Rows are range-partitioned and sorted within partitions; each row's number
    within its partition comes from ``monotonically_increasing_id`` and each
    partition's offset from the counts of the partitions before it.
    """
    spark = df.sparkSession
    n_parts = _partitions_for(spark, parts)
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # a row a partition
    offsets = ranged.groupBy("_pid").count().select(
        "_pid", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local).cast("long")).drop("_pid", "_mid", "_offset"))


def _running_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    carried: dict[str, int] = {}
    for pdf in batches:
        if pdf.empty:
            continue
        ends = pdf.groupby("name", sort=False)["cnt"].cumsum()
        base = pdf["name"].map(lambda k: carried.get(k, 0)).astype("int64")
        pdf = pdf.assign(local_end=(ends + base).astype("int64"), pid=pid)
        last = pdf.groupby("name", sort=False)["local_end"].last()
        carried.update(last.to_dict())
        yield pdf[["pid", "name", "value", "cnt", "local_end"]]


_RUNNING_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("local_end", T.LongType()),
])


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    parts: int | None = None) -> dict[str, list[float | None]]:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``.

    NULL and NaN values are dropped.  Returns, per column, one value per
    probability (``None`` for a column with no values).  Work is distributed:
    distinct values are counted with a partial aggregation, range-partitioned,
    and only the handful of rows at the target ranks reach the driver.
    """
    spark = df.sparkSession
    cols = list(columns)
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("kv")).select("kv.name", "kv.value")
    values = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    n_parts = _partitions_for(spark, parts)
    ranged = (counts.repartitionByRange(n_parts, "name", "value")
              .sortWithinPartitions("name", "value")
              .mapInPandas(_running_counts, _RUNNING_SCHEMA))
    ranged = cut_lineage(ranged)
    totals = ranged.groupBy("pid", "name").agg(F.max("local_end").alias("total"))  # a row a partition and column
    each = Window.partitionBy("name")
    earlier = each.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("pid", "name", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"),
                            F.sum("total").over(each).alias("size"))
    places = [F.lit(float(p)) * (F.col("size") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[rank(place) for place in places for rank in (F.floor, F.ceil)]))
    end = F.col("offset") + F.col("local_end")
    hits = F.filter(ranks, lambda r: (r >= end - F.col("cnt")) & (r < end))
    found = (ranged.join(F.broadcast(offsets), ["pid", "name"])
             .select("name", "value", "size", F.explode(hits).alias("rank")).collect())
    sizes = {r["name"]: r["size"] for r in found}
    at = {(r["name"], r["rank"]): r["value"] for r in found}

    def quantile(name: str, p: float) -> float | None:
        if name not in sizes:
            return None
        place = p * (sizes[name] - 1)
        low, high = at[name, math.floor(place)], at[name, math.ceil(place)]
        return low + (high - low) * (place - math.floor(place))

    return {c: [quantile(c, p) for p in probs] for c in cols}
