"""Profile, score and segment jobs against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from faresight.plans import features, features_sql, profiles, profiles_sql
from tests.helpers import assert_matches_sql

CASES = [
    ("click_histogram", 1),
    ("age_histogram", 1),
    ("click_box_stats", None),
    ("click_outliers", 1),
    ("standardized_features", 1),
    ("min_max_scaled_features", 1),
    ("value_scores", 1),
    ("booking_segments", 1),
    ("segment_counts", 1),
    ("perk_segment_crosstab", 2),
    ("segment_summary", 1),
    ("segment_group_means", 1),
    ("segment_demographics", 4),
]


@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_duckdb_sql(spark, sf01, name, key):
    df = getattr(profiles, name)(spark, sf01)
    sql = getattr(profiles_sql, name.upper() + "_SQL")
    assert_matches_sql(df, sf01, sql, key)


def test_clean_user_features(spark, sf01):
    df = features.clean_user_features(spark, sf01)
    assert_matches_sql(df, sf01, features_sql.CLEAN_USER_FEATURES_SQL, 1)
