"""Independent SQL (DuckDB dialect) for the profile, score and segment jobs."""

from faresight.plans.features_sql import CLEAN_CTES, CLEAN_FEATURES, PERKS_WITH_NIGHTS

FEATURES = ["num_clicks", "num_sessions", "avg_session_duration", "avg_bags", "age", "gender",
            "married", "has_children", "home_country", "num_trips", "num_flights",
            "money_spent_hotel", "time_after_booking", "avg_km_flown", "avg_nights_per_trip"]

SEGMENTED = CLEAN_FEATURES + """,
segments AS (
    SELECT user_id,
           CASE WHEN num_trips = 0 THEN 'First Timer'
                WHEN num_flights >= 10 AND avg_km_flown > 5000 THEN 'Frequent Flyer'
                WHEN money_spent_hotel >= 1500 AND avg_nights_per_trip >= 5 THEN 'Luxury Traveler'
                WHEN time_after_booking >= 10 THEN 'Planner'
                WHEN time_after_booking < 3 THEN 'Spontaneous Booker'
                WHEN has_children = 1 AND avg_bags > 2 THEN 'Family Traveler'
                WHEN num_sessions < 5 OR num_clicks < 10 THEN 'Low Engagement'
                ELSE 'General' END AS booking_segment
    FROM clean
)"""


def _histogram_sql(source: str, column: str, bins: int) -> str:
    return f"""WITH {PERKS_WITH_NIGHTS if source == 'user_perks' else CLEAN_CTES},
vals AS (SELECT CAST({column} AS DOUBLE) AS v FROM {source}
         WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE))),
rng AS (SELECT CASE WHEN min(v) IS NULL THEN -0.5 WHEN min(v) = max(v) THEN min(v) - 0.5
                    ELSE min(v) END AS lo,
               CASE WHEN min(v) IS NULL THEN 0.5 WHEN min(v) = max(v) THEN max(v) + 0.5
                    ELSE max(v) END AS hi FROM vals),
edges AS (SELECT CAST(b AS INTEGER) AS bin, lo + b * ((hi - lo) / {bins}) AS lower,
                 CASE WHEN b = {bins - 1} THEN hi ELSE lo + (b + 1) * ((hi - lo) / {bins}) END
                     AS upper
          FROM rng, range({bins}) t(b))
SELECT e.bin, e.lower, e.upper,
       CAST((SELECT count(*) FROM vals
             WHERE v >= e.lower AND (v < e.upper OR (e.bin = {bins - 1} AND v <= e.upper)))
            AS BIGINT) AS users
FROM edges e"""


CLICK_HISTOGRAM_SQL = _histogram_sql("user_perks", "num_clicks", 100)

AGE_HISTOGRAM_SQL = _histogram_sql("clean", "age", 10)

_BOX = f"""WITH {PERKS_WITH_NIGHTS},
vals AS (SELECT CAST(num_clicks AS DOUBLE) AS v FROM user_perks WHERE num_clicks IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM vals),
w AS (SELECT q1, median, q3, q3 - q1 AS iqr,
             (SELECT min(v) FROM vals WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(v) FROM vals WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q)"""

CLICK_BOX_STATS_SQL = _BOX + """
SELECT q1, median, q3, iqr, lower_whisker, upper_whisker,
       CAST((SELECT count(*) FROM vals WHERE v < lower_whisker OR v > upper_whisker) AS BIGINT)
           AS outliers
FROM w"""

CLICK_OUTLIERS_SQL = _BOX + """
SELECT p.user_id, p.num_clicks,
       CASE WHEN p.num_clicks < w.lower_whisker THEN 'low' ELSE 'high' END AS side
FROM user_perks p, w
WHERE p.num_clicks < w.lower_whisker OR p.num_clicks > w.upper_whisker"""

STANDARDIZED_FEATURES_SQL = CLEAN_FEATURES + " SELECT user_id, " + ", ".join(
    f"CASE WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in FEATURES
) + " FROM clean"

_SCALED = CLEAN_FEATURES + """,
scaled AS (SELECT user_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    for c in ["money_spent_hotel", "num_trips", "avg_session_duration", "num_clicks"]
) + " FROM clean)"

MIN_MAX_SCALED_FEATURES_SQL = _SCALED + " SELECT * FROM scaled"

VALUE_SCORES_SQL = _SCALED + """ SELECT user_id,
    (money_spent_hotel * 0.4 + num_trips * 0.3 + avg_session_duration * 0.2
     + num_clicks * 0.1) * 100.0 AS value_score FROM scaled"""

BOOKING_SEGMENTS_SQL = SEGMENTED + " SELECT user_id, booking_segment FROM segments"

SEGMENT_COUNTS_SQL = SEGMENTED + """ SELECT booking_segment, CAST(count(*) AS BIGINT) AS users
FROM segments GROUP BY booking_segment"""

PERK_SEGMENT_CROSSTAB_SQL = SEGMENTED + """,
pairs AS (SELECT s.booking_segment, p.perk FROM segments s JOIN user_perks p USING (user_id)),
segs AS (SELECT DISTINCT booking_segment FROM pairs),
perks AS (SELECT DISTINCT perk FROM pairs)
SELECT g.booking_segment, k.perk,
       CAST((SELECT count(*) FROM pairs x
             WHERE x.booking_segment = g.booking_segment AND x.perk = k.perk) AS BIGINT) AS users
FROM segs g, perks k"""

SEGMENT_SUMMARY_SQL = SEGMENTED + """ SELECT s.booking_segment, """ + ", ".join(
    f"round_even(avg(CAST({e} AS DOUBLE)) * 100, 0) / 100 AS {c}" for c, e in [
        ("age", "c.age"), ("money_spent_hotel", "c.money_spent_hotel"),
        ("num_sessions", "c.num_sessions"), ("num_trips", "c.num_trips"),
        ("value_score", "c.money_spent_hotel / (c.num_sessions + 1)"),
        ("has_children", "c.has_children"), ("avg_bags", "c.avg_bags"),
        ("avg_nights_per_trip", "c.avg_nights_per_trip")]
) + " FROM clean c JOIN segments s USING (user_id) GROUP BY s.booking_segment"

SEGMENT_GROUP_MEANS_SQL = SEGMENTED + """ SELECT s.booking_segment,
    CAST(count(*) AS BIGINT) AS users, """ + ", ".join(
    f"avg(CAST(c.{c} AS DOUBLE)) AS {c}" for c in FEATURES
) + " FROM clean c JOIN segments s USING (user_id) GROUP BY s.booking_segment"

SEGMENT_DEMOGRAPHICS_SQL = SEGMENTED + """ SELECT s.booking_segment, p.gender, p.has_children,
    p.home_country, CAST(count(*) AS BIGINT) AS users
FROM user_perks p JOIN segments s USING (user_id)
GROUP BY s.booking_segment, p.gender, p.has_children, p.home_country"""
