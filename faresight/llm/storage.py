"""Intermediate tables in the shared folder, and small helpers for documents of any shape."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.distributed import shared_folder

_made: list[tuple[SparkSession, str]] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the cluster's shared folder, removed when Python exits."""
    path = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _made.append((spark, path))
    return path


def saved(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    This cuts the lineage, survives the loss of executors, and gives Spark the
    table's true size, so that it broadcasts only what is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@atexit.register
def _remove_made() -> None:
    for spark, path in _made:
        try:
            jvm = spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        except Exception:  # the JVM may be gone already; the folder then stays for its owner
            return


def text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hands Python at most ``rows`` rows at a time for the rest of the session, as texts are long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first variant of it that is no column of ``df`` (case-insensitive)."""
    taken = {c.lower() for c in df.columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_key(text: Column) -> Column:
    """Identifies a text's content; a missing text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
