"""Physical-plan properties that matter at scale: one session scan, pushed filters, pruning."""

from __future__ import annotations

from faresight.plans import features
from faresight.plans.features import CORE_SESSION_COLUMNS


def _leaves(df):
    plan = df._jdf.queryExecution().sparkPlan()  # physical plan before adaptive execution
    leaves = plan.collectLeaves()
    return [leaves.apply(i) for i in range(leaves.length())]


def test_user_perks_reads_sessions_through_one_cached_relation(spark, sf01):
    df = features.user_perks(spark, sf01)
    leaves = _leaves(df)
    direct = [leaf for leaf in leaves
              if leaf.nodeName().startswith("Scan") and "sessions.parquet" in leaf.toString()]
    cached = [leaf for leaf in leaves if leaf.nodeName() == "InMemoryTableScan"]
    assert direct == []
    assert cached
    inner = df._jdf.queryExecution().sparkPlan().toString()
    assert "GreaterThan(session_start,2023-01-04T00:00)" in inner
    scans = [line for line in inner.splitlines() if "sessions.parquet" in line]
    for line in scans:
        columns = line.split("FileScan parquet [")[1].split("]")[0].split(",")
        assert sorted(c.split("#")[0] for c in columns) == sorted(CORE_SESSION_COLUMNS)


def test_user_perks_has_no_python_in_the_hot_path(spark, sf01):
    text = features.user_perks(spark, sf01)._jdf.queryExecution().sparkPlan().toString()
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def _scans(df, table):
    return sum(leaf.nodeName().startswith("Scan") and f"{table}.parquet" in leaf.toString()
               for leaf in _leaves(df))


def test_session_queries_read_each_table_once_and_only_if_needed(spark, sf01):
    assert _scans(features.enriched_sessions(spark, sf01), "sessions") == 1
    assert _scans(features.session_metrics(spark, sf01), "hotels") == 0
    assert _scans(features.user_nights(spark, sf01), "flights") == 0
    for job in (features.trip_lead_days, features.trip_distances):
        assert _scans(job(spark, sf01), "flights") == 1
        assert _scans(job(spark, sf01), "hotels") == 0
