"""Streaming jobs that keep the cohort, the session metrics and the perks current.

Sessions arrive as appended Parquet files, read with the declared schema.
Repeated rows are dropped across batches by a stateful ``dropDuplicates`` on
``session_id`` (its state is partitioned by session id, so it spreads evenly).
Progress and state live in a checkpoint folder, so a stopped job restarts where
it left off without losing or double counting rows.  Results are upserted per
micro-batch into a ``KeyedTable`` keyed by ``user_id``.  State is kept in RocksDB,
so it may outgrow the executors' memory (see ``stream_settings``).

* ``start_active_users`` and ``start_session_metrics`` are streaming
  aggregations in update mode: only customers whose counts changed in a batch
  are written.
* ``start_user_perks`` must apply late cancellations to trips booked in earlier
  batches, which a running aggregate cannot undo.  It keeps the distinct
  sessions in a store bucketed by customer (plus a trip index bucketed by
  trip) and, per batch, recomputes with the batch feature plan only the
  customers the batch can affect: its own customers and everyone sharing a
  trip with them, plus the cancelling customers those trips need.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from typing import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faresight.config import SegmentationConfig
from faresight.functions.scalars import duration_seconds
from faresight.operators.cohort import SESSION_COLUMNS, sessions_since
from faresight.operators.distributed import cut_lineage
from faresight.plans.features import DEFAULT, FeaturePlan
from faresight.sources.tables import TABLE_SCHEMAS, TravelTables, read_table
from faresight.streaming.keyed_table import KeyedTable

ACTIVE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_count", T.LongType()),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_count", T.LongType()),
    T.StructField("num_clicks", T.LongType()),
    T.StructField("avg_session_duration", T.DoubleType()),
    T.StructField("avg_bags", T.DoubleType()),
])

PERKS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("num_clicks", T.LongType()),
    T.StructField("num_sessions", T.LongType()),
    T.StructField("avg_session_duration", T.DoubleType()),
    T.StructField("avg_bags", T.DoubleType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("married", T.BooleanType()),
    T.StructField("has_children", T.BooleanType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("home_airport", T.StringType()),
    T.StructField("num_trips", T.LongType()),
    T.StructField("num_flights", T.LongType()),
    T.StructField("money_spent_hotel", T.DoubleType()),
    T.StructField("time_after_booking", T.DoubleType()),
    T.StructField("avg_km_flown", T.DoubleType()),
    T.StructField("perk", T.StringType()),
])


#: Partitions of a stream's state at least, where the session has as many shuffle partitions.
LEAST_STATE_PARTITIONS = 24
_STATE_STORE = "spark.sql.streaming.stateStore"


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Settings a new stream starts with; a restarted one keeps the store and partitions it began with.

    Every batch commits files for each partition of each state, so there are
    two partitions a core, not as many as a large batch shuffle wants.  RocksDB
    keeps the session ids on disk and a bounded part of them in memory.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": str(min(shuffle, wanted)),
        f"{_STATE_STORE}.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",  # would look up each key once more
    }


@contextmanager
def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Holds ``settings`` while a stream starts, which copies them, and then restores the session's own."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_session_stream(spark: SparkSession, folder: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Session files appended to ``folder``, read as a stream with the declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["sessions"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def distinct_recent_stream(sessions: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Recent sessions, each ``session_id`` once across all batches."""
    return sessions_since(sessions, config.cutoff).dropDuplicates(["session_id"])


def _start(df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _with_settings(df.sparkSession, stream_settings(df.sparkSession)):
        return writer.start()


def active_users_table(output: str) -> KeyedTable:
    return KeyedTable(output, "user_id", ACTIVE_SCHEMA)


def start_active_users(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
                       config: SegmentationConfig = DEFAULT, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Streams distinct recent session counts per customer into ``output``."""
    recent = distinct_recent_stream(read_session_stream(spark, input_folder, files_per_batch),
                                    config)
    counts = (recent.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("session_count")))
    return _start(counts, active_users_table(output).upsert, checkpoint, available_now)


def active_users_view(spark: SparkSession, output: str,
                      config: SegmentationConfig = DEFAULT) -> DataFrame:
    """The current cohort from the upserted counts."""
    return (active_users_table(output).read(spark)
            .filter(F.col("session_count") > F.lit(config.more_than)))


def session_metrics_table(output: str) -> KeyedTable:
    return KeyedTable(output, "user_id", METRICS_SCHEMA)


def start_session_metrics(spark: SparkSession, input_folder: str, flights_source, output: str,
                          checkpoint: str, config: SegmentationConfig = DEFAULT,
                          files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Streams per-customer clicks, sessions, mean length and mean bags into ``output``.

    Each session is read, and its id kept, once.  The join with the static flights
    table also compares a hash, which is the session's own where no trip is
    named, so those sessions never gather in one partition.
    """
    recent = distinct_recent_stream(read_session_stream(spark, input_folder, files_per_batch),
                                    config)
    flights = (read_table(spark, flights_source, "flights").select("trip_id", "checked_bags")
               .withColumn("_spread", F.xxhash64("trip_id")))
    rows = (recent.select("session_id", "user_id", "trip_id", "session_start", "session_end", "page_clicks")
            .withColumn("_spread", F.xxhash64(F.coalesce("trip_id", "session_id")))
            .join(flights, ["trip_id", "_spread"], "left"))
    agg = (rows.filter(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("session_count"),
                F.sum("page_clicks").cast("long").alias("num_clicks"),
                F.avg(duration_seconds("session_start", "session_end"))
                 .alias("avg_session_duration"),
                F.avg("checked_bags").alias("avg_bags")))
    return _start(agg, session_metrics_table(output).upsert, checkpoint, available_now)


def session_metrics_view(spark: SparkSession, output: str,
                         config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Current metrics of active customers, as in the batch session metrics."""
    t = session_metrics_table(output).read(spark)
    return (t.filter(F.col("session_count") > F.lit(config.more_than))
            .select("user_id", "num_clicks", F.col("session_count").alias("num_sessions"),
                    "avg_session_duration", "avg_bags"))


def user_perks_table(output: str) -> KeyedTable:
    return KeyedTable(output, "user_id", PERKS_SCHEMA)


class SessionStore:
    """Distinct recent sessions seen so far, laid out for keyed lookups.

    Each micro-batch goes to its own ``batch=<id>`` folder (overwritten on
    replay), split into ``user_bucket`` folders by a hash of ``user_id``.  A trip
    index with the trip-session keys is split into ``trip_bucket`` folders by a
    hash of ``trip_id``.  Lookups name the buckets they need, so Spark lists and
    reads only those folders.
    """

    def __init__(self, path: str, buckets: int = 64):
        self.path = path
        self.buckets = buckets

    def user_bucket(self, col: str = "user_id"):
        return F.pmod(F.xxhash64(F.col(col), F.lit(11)), F.lit(self.buckets)).cast("int")

    def trip_bucket(self, col: str = "trip_id"):
        return F.pmod(F.xxhash64(F.col(col), F.lit(13)), F.lit(self.buckets)).cast("int")

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Stores one micro-batch (replacing a failed attempt) and returns it as written."""
        sessions = os.path.join(self.path, "sessions", f"batch={int(batch_id)}")
        trips = os.path.join(self.path, "trips", f"batch={int(batch_id)}")
        (rows.select(*SESSION_COLUMNS).withColumn("user_bucket", self.user_bucket())
             .repartition("user_bucket")  # a file a bucket, not one from every task
             .write.mode("overwrite").partitionBy("user_bucket").parquet(sessions))
        spark = rows.sparkSession
        written = spark.read.schema(TABLE_SCHEMAS["sessions"]).parquet(sessions)
        (written.filter(F.col("trip_id").isNotNull())
                .select("trip_id", "user_id", "cancellation")
                .withColumn("trip_bucket", self.trip_bucket())
                .repartition("trip_bucket")
                .write.mode("overwrite").partitionBy("trip_bucket").parquet(trips))
        return written

    def _buckets(self, keys: DataFrame, bucket) -> list[int]:
        return [r[0] for r in keys.select(bucket.alias("b")).distinct().collect()]

    def sessions_of(self, spark: SparkSession, users: DataFrame) -> DataFrame:
        """Stored sessions of the given customers, reading only their buckets."""
        full = T.StructType(TABLE_SCHEMAS["sessions"].fields + [
            T.StructField("batch", T.LongType()), T.StructField("user_bucket", T.IntegerType())])
        wanted = self._buckets(users, self.user_bucket())
        stored = spark.read.schema(full).parquet(os.path.join(self.path, "sessions"))
        return (stored.filter(F.col("user_bucket").isin(wanted))
                .join(users.select("user_id").distinct(), "user_id", "left_semi")
                .select(*SESSION_COLUMNS))

    def trip_sessions_of(self, spark: SparkSession, trips: DataFrame) -> DataFrame:
        """``(trip_id, user_id, cancellation)`` of stored sessions naming the given trips."""
        full = T.StructType([
            T.StructField("trip_id", T.StringType()), T.StructField("user_id", T.LongType()),
            T.StructField("cancellation", T.BooleanType()),
            T.StructField("batch", T.LongType()), T.StructField("trip_bucket", T.IntegerType())])
        wanted = self._buckets(trips, self.trip_bucket())
        stored = spark.read.schema(full).parquet(os.path.join(self.path, "trips"))
        return (stored.filter(F.col("trip_bucket").isin(wanted))
                .join(trips.select("trip_id").distinct(), "trip_id", "left_semi")
                .select("trip_id", "user_id", "cancellation"))


def affected_sessions(store: SessionStore, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers a batch can change, and the stored sessions needed to recompute them.

    Affected: the batch's customers and every customer sharing a trip with
    them (a late cancellation, or a canceller becoming active, changes those
    trips).  Needed: all sessions of the affected customers and of customers
    who cancelled one of their trips (whose activity decides if it counts).
    Every lookup reads only the store buckets of the keys it asks for.
    """
    spark = batch.sparkSession
    batch_users = cut_lineage(batch.select("user_id").distinct())
    touched = (store.sessions_of(spark, batch_users)
               .filter(F.col("trip_id").isNotNull()).select("trip_id").distinct())
    sharing = store.trip_sessions_of(spark, touched).select("user_id")
    affected = cut_lineage(batch_users.unionByName(sharing).distinct())
    their_trips = (store.sessions_of(spark, affected)
                   .filter(F.col("trip_id").isNotNull()).select("trip_id").distinct())
    cancellers = (store.trip_sessions_of(spark, their_trips)
                  .filter(F.col("cancellation") == F.lit(True)).select("user_id"))
    relevant = cut_lineage(affected.unionByName(cancellers).distinct())
    return affected, store.sessions_of(spark, relevant)


def start_user_perks(spark: SparkSession, input_folder: str, static_source, output: str,
                     store_path: str, checkpoint: str, config: SegmentationConfig = DEFAULT,
                     files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Streams sessions and upserts the metrics-and-perk row of every affected customer."""
    users = read_table(spark, static_source, "users")
    flights = read_table(spark, static_source, "flights")
    hotels = read_table(spark, static_source, "hotels")
    store = SessionStore(store_path)
    table = user_perks_table(output)
    recent = distinct_recent_stream(read_session_stream(spark, input_folder, files_per_batch),
                                    config)

    # The batch plan shuffles whole customers, so it has the session's partitions, not the state's.
    shuffle = {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}

    def process(batch: DataFrame, batch_id: int) -> None:
        with _with_settings(batch.sparkSession, shuffle):
            written = store.append(batch, batch_id)
            affected, needed = affected_sessions(store, written.select("user_id"))
            plan = FeaturePlan(TravelTables(users, needed, flights, hotels), config)
            rows = plan.user_perks.join(affected, "user_id", "left_semi")
            table.upsert(rows, batch_id)
            plan.release()

    return _start(recent, process, checkpoint, available_now, "append")


def user_perks_view(spark: SparkSession, output: str) -> DataFrame:
    """The current metrics-and-perk row of every active customer."""
    return user_perks_table(output).read(spark)
