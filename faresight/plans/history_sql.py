"""Independent SQL (DuckDB dialect) for the jobs of ``history``, ``checks`` and segment conversion."""

from faresight.plans.features_sql import _METRICS
from faresight.plans.profiles_sql import _SCALED, SEGMENTED

_MONTHS = [f"2023-{month:02d}-01" for month in range(2, 9)]


def _perks_before(day: str) -> str:
    """The perk job over only those sessions that start before ``day``."""
    known = _METRICS.replace("FROM sessions", "FROM known_sessions")
    return (f"(WITH known_sessions AS (SELECT * FROM sessions WHERE session_start < TIMESTAMP '{day} 00:00:00'), "
            f"{known} SELECT DATE '{day}' AS day, user_id, perk FROM user_perks)")


PERK_HISTORY_SQL = "WITH due AS (" + " UNION ALL ".join(map(_perks_before, _MONTHS)) + """),
marked AS (SELECT *, lag(perk) OVER (PARTITION BY user_id ORDER BY day) IS DISTINCT FROM perk AS new FROM due)
SELECT user_id, perk, day AS valid_from, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS valid_to
FROM marked WHERE new"""

DISCOUNT_RESPONSE_SQL = "WITH due AS " + _perks_before("2023-05-01") + """,
visits AS (
    SELECT DISTINCT s.*, perk FROM sessions s JOIN due USING (user_id)
    WHERE session_start >= TIMESTAMP '2023-05-01 00:00:00' AND cancellation IS NOT TRUE
),
offers AS (
    SELECT user_id, perk, 'flight' AS product, flight_discount AS offered, flight_booked IS TRUE AS books FROM visits
    UNION ALL
    SELECT user_id, perk, 'hotel', hotel_discount, hotel_booked IS TRUE FROM visits
),
shares AS (
    SELECT user_id, perk, product, avg(CASE WHEN offered THEN books::INT END) AS offered,
           avg(CASE WHEN NOT offered THEN books::INT END) AS plain
    FROM offers GROUP BY ALL
)
SELECT p.perk, p.product, count(s.user_id) AS users, avg(offered) AS offered_rate, avg(plain) AS plain_rate,
       avg(offered) - avg(plain) AS uplift,
       CASE WHEN count(s.user_id) > 1 THEN stddev_samp(offered - plain) / sqrt(count(s.user_id)) END AS standard_error
FROM (SELECT DISTINCT perk, unnest(['flight', 'hotel']) AS product FROM due) p
LEFT JOIN (SELECT * FROM shares WHERE offered IS NOT NULL AND plain IS NOT NULL) s USING (perk, product)
GROUP BY p.perk, p.product"""

BOOKING_JOURNEYS_SQL = """WITH visits AS (
    SELECT DISTINCT *, flight_booked IS TRUE OR hotel_booked IS TRUE AS books FROM sessions
    WHERE cancellation IS NOT TRUE AND user_id IS NOT NULL AND session_start IS NOT NULL
),
numbered AS (
    SELECT *, coalesce(sum(books::INT) OVER (PARTITION BY user_id ORDER BY session_start, session_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey FROM visits
)
SELECT max(session_id) FILTER (books) AS session_id, user_id, max(trip_id) FILTER (books) AS trip_id,
       count(*) AS visits,
       date_diff('microsecond', min(session_start), max(session_start) FILTER (books)) / 86400000000.0 AS looking_days,
       CAST(coalesce(sum(page_clicks), 0) AS BIGINT) AS page_clicks,
       count(*) FILTER (flight_discount IS TRUE OR hotel_discount IS TRUE) AS discount_visits
FROM numbered GROUP BY user_id, journey HAVING bool_or(books)"""

SOURCE_VIOLATIONS_SQL = """WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT 'sessions' AS table_name, session_id AS row_key, 'unknown_user' AS rule FROM s
    WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL SELECT 'sessions', session_id, 'ends_before_start' FROM s WHERE session_end < session_start
UNION ALL SELECT 'sessions', session_id, 'no_trip' FROM s
    WHERE trip_id IS NULL AND (flight_booked OR hotel_booked OR cancellation)
UNION ALL SELECT 'sessions', session_id, 'no_flight' FROM s
    WHERE flight_booked AND trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.trip_id = s.trip_id)
UNION ALL SELECT 'sessions', session_id, 'no_hotel' FROM s
    WHERE hotel_booked AND trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.trip_id = s.trip_id)
UNION ALL SELECT 'hotels', trip_id, 'negative_nights' FROM hotels WHERE nights < 0
UNION ALL SELECT 'hotels', trip_id, 'leaves_before_arrival' FROM hotels WHERE check_out_time < check_in_time"""

SEGMENT_VALUE_AND_CONVERSION_SQL = SEGMENTED + """,
visits AS (
    SELECT user_id, count(*) AS sessions,
           count(*) FILTER ((flight_booked OR hotel_booked) AND cancellation IS NOT TRUE) AS bookings
    FROM cohort GROUP BY user_id
),
scores AS (""" + _SCALED + """ SELECT user_id,
    (money_spent_hotel * 0.4 + num_trips * 0.3 + avg_session_duration * 0.2 + num_clicks * 0.1) * 100.0 AS value_score
    FROM scaled)
SELECT booking_segment, count(*) AS users, avg(value_score) AS value_score, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(bookings) AS BIGINT) AS bookings, sum(bookings) / sum(sessions) AS conversion_rate
FROM segments JOIN visits USING (user_id) LEFT JOIN scores USING (user_id) GROUP BY booking_segment"""
