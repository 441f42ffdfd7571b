"""Streams keep each session once, in state that grows with neither memory nor shuffle partitions."""

from pyspark.sql import functions as F

from faresight.sources.tables import TABLE_SCHEMAS
from faresight.streaming import jobs


def _table(rows, name):
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in TABLE_SCHEMAS[name].fields])


def test_session_metrics_read_and_keep_each_session_once(spark, tmp_path):
    rows = spark.range(40).select(
        F.concat(F.lit("s"), F.col("id")).alias("session_id"), (F.col("id") % 4).alias("user_id"),
        F.when(F.col("id") < 20, F.concat(F.lit("t"), F.col("id"))).alias("trip_id"),
        F.lit("2023-02-01 10:00:00").alias("session_start"), F.lit("2023-02-01 10:00:30").alias("session_end"),
        F.lit(3).alias("page_clicks"))
    flights = spark.range(10).select(F.concat(F.lit("t"), F.col("id")).alias("trip_id"), F.lit(2).alias("checked_bags"))
    _table(flights, "flights").write.parquet(str(tmp_path / "flights.parquet"))
    folders = [str(tmp_path / name) for name in ("input", "output", "checkpoint")]

    def run():
        _table(rows, "sessions").coalesce(1).write.mode("append").parquet(folders[0])
        query = jobs.start_session_metrics(spark, folders[0], str(tmp_path), *folders[1:])
        query.awaitTermination()
        return query.lastProgress

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        first = run()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first["numInputRows"] == 40
    states = first["stateOperators"]
    assert len(states) == 2
    assert all(s["numShufflePartitions"] < 500 and "rocksdbGetCount" in s["customMetrics"] for s in states)
    run()  # the same sessions once more, after a restart
    got = {tuple(r) for r in jobs.session_metrics_view(spark, folders[1]).collect()}
    assert got == {(user, 30, 10, 30.0, 2.0) for user in range(4)}


def test_active_users_keep_their_state_on_disk(spark, tmp_path):
    rows = spark.range(24).select(
        F.concat(F.lit("s"), F.col("id")).alias("session_id"), F.when(F.col("id") < 16, F.col("id") % 2).alias("user_id"),
        F.lit("2023-02-01 10:00:00").alias("session_start"))
    _table(rows, "sessions").write.parquet(str(tmp_path / "input"))
    folders = [str(tmp_path / name) for name in ("input", "output", "checkpoint")]
    query = jobs.start_active_users(spark, *folders)
    query.awaitTermination()
    assert all("rocksdbGetCount" in s["customMetrics"] for s in query.lastProgress["stateOperators"])
    assert {tuple(r) for r in jobs.active_users_view(spark, folders[1]).collect()} == {(0, 8), (1, 8)}
