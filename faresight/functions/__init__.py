"""Column expressions used across the operators; all run inside Spark's codegen."""

from faresight.functions.scalars import (
    age_years,
    cluster_name,
    duration_seconds,
    haversine_km,
    lead_days,
    safe_name,
    spend_per_session,
    stay_nights,
    timestamp_literal,
)

__all__ = [
    "age_years",
    "cluster_name",
    "duration_seconds",
    "haversine_km",
    "lead_days",
    "safe_name",
    "spend_per_session",
    "stay_nights",
    "timestamp_literal",
]
