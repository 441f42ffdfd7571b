"""Feature jobs against independent DuckDB SQL on the small and medium tables."""

from __future__ import annotations

import pytest

from faresight.plans import features, features_sql
from tests.helpers import assert_matches_sql

# job name, number of leading key columns (None: compare whole rows)
CASES = [
    ("recent_sessions", 1),
    ("active_users", 1),
    ("cohort_sessions", 1),
    ("enriched_sessions", 1),
    ("cancelled_trips", 1),
    ("valid_trip_sessions", 1),
    ("valid_trip_sessions_null_aware", 1),
    ("hotel_stays", 1),
    ("session_metrics", 1),
    ("trip_metrics", 1),
    ("user_perks", 1),
    ("user_nights", 1),
    ("perk_counts", 1),
    ("perk_file_names", 1),
    ("spend_per_session_scores", 1),
    ("cohort_funnel", None),
    ("session_durations", 1),
    ("user_ages", 1),
    ("trip_lead_days", 1),
    ("trip_distances", 1),
    ("source_null_profile", 2),
    ("null_profile", 1),
]


@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_duckdb_sql(spark, sf01, name, key):
    df = getattr(features, name)(spark, sf01)
    sql = getattr(features_sql, name.upper() + "_SQL")
    assert_matches_sql(df, sf01, sql, key)


@pytest.mark.parametrize("name", ["user_perks", "active_users", "cohort_funnel"])
def test_smallest_tables(spark, sf001, name):
    df = getattr(features, name)(spark, sf001)
    sql = getattr(features_sql, name.upper() + "_SQL")
    assert_matches_sql(df, sf001, sql, 1 if name != "cohort_funnel" else None)


def test_user_perks_schema(spark, sf001):
    df = features.user_perks(spark, sf001)
    assert [f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields] == [
        "user_id bigint", "num_clicks bigint", "num_sessions bigint",
        "avg_session_duration double", "avg_bags double", "age double", "birthdate date",
        "gender string", "married boolean", "has_children boolean", "home_country string",
        "home_city string", "home_airport string", "num_trips bigint", "num_flights bigint",
        "money_spent_hotel double", "time_after_booking double", "avg_km_flown double",
        "perk string"]


def test_missing_table_fails_loudly(spark, tmp_path):
    from faresight.sources.tables import SourceTableError

    with pytest.raises(SourceTableError, match="users"):
        features.user_perks(spark, {"users": str(tmp_path / "nope.parquet"),
                                    "sessions": str(tmp_path / "none.parquet")})


def test_spark_sql_version_of_user_perks_agrees(spark, sf01):
    from tests.helpers import assert_rows_equal

    via_sql = features.user_perks_from_sql(spark, sf01)
    via_frames = features.user_perks(spark, sf01)
    assert via_sql.columns == via_frames.columns
    assert_rows_equal([tuple(r) for r in via_sql.collect()],
                      [tuple(r) for r in via_frames.collect()], 1)
