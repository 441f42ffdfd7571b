"""A table keyed by one column that takes upserts from streaming micro-batches.

Without a transactional table format on the classpath, upserts are kept as a
merge-on-read change log: each micro-batch writes its changed rows into its own
``batch=<id>`` folder with ``overwrite``, so a batch replayed after a failure
replaces its earlier attempt instead of adding to it.  Reading takes, per key,
the row of the latest batch (``max_by``), a partial aggregation on the key.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedTable:
    """Upsert target keyed by ``key`` stored under ``path``."""

    def __init__(self, path: str, key: str, schema: T.StructType):
        self.path = path
        self.key = key
        self.schema = schema

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Replaces the stored rows of every key present in ``rows`` (idempotent per batch)."""
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
             .write.mode("overwrite").parquet(os.path.join(self.path, f"batch={int(batch_id)}")))

    def _log(self, spark: SparkSession) -> DataFrame | None:
        full = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType())])
        try:
            return spark.read.schema(full).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # nothing stored yet
                return None
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: the latest stored row of every key."""
        log = self._log(spark)
        if log is None:
            return spark.createDataFrame([], self.schema)
        values = [f.name for f in self.schema.fields if f.name != self.key]
        latest = log.groupBy(self.key).agg(
            F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
        return latest.select(self.key, *[F.col(f"_row.{c}").alias(c) for c in values]) \
                     .select(*[f.name for f in self.schema.fields])
