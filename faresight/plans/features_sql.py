"""Independent SQL (DuckDB dialect) for the feature jobs, used as independent checks.

Each constant computes the same relation as the job of the same name in
``faresight.plans.features``, with the default parameters written in, over
views named ``users``, ``sessions``, ``flights`` and ``hotels``.
"""

_COHORT = """
recent AS (
    SELECT DISTINCT * FROM sessions
    WHERE session_start > TIMESTAMP '2023-01-04 00:00:00'
),
activity AS (
    SELECT user_id, count(*) AS session_count
    FROM recent WHERE user_id IS NOT NULL GROUP BY user_id
),
active AS (
    SELECT user_id, session_count FROM activity WHERE session_count > 7
),
cohort AS (
    SELECT r.* FROM recent r WHERE r.user_id IN (SELECT user_id FROM active)
),
cancelled AS (
    SELECT DISTINCT trip_id FROM cohort WHERE cancellation AND trip_id IS NOT NULL
),
valid AS (
    SELECT * FROM cohort
    WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM cancelled)
)"""

_HAVERSINE = """(2 * 6371.0 * asin(CASE
        WHEN sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
                  + cos(radians({lat1})) * cos(radians({lat2}))
                    * pow(sin(radians({lon2} - {lon1}) / 2), 2)) > 1 THEN 1.0
        ELSE sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
                  + cos(radians({lat1})) * cos(radians({lat2}))
                    * pow(sin(radians({lon2} - {lon1}) / 2), 2)) END))"""

_DURATION = "(date_diff('microsecond', {start}, {end}) / 1000000.0)"

_AGE = """CAST(year(DATE '2025-07-10') - year({b})
    - CASE WHEN month(DATE '2025-07-10') < month({b})
             OR (month(DATE '2025-07-10') = month({b}) AND day(DATE '2025-07-10') < day({b}))
           THEN 1 ELSE 0 END AS DOUBLE)"""

_METRICS = _COHORT + f""",
session_m AS (
    SELECT c.user_id,
           sum(c.page_clicks) AS num_clicks,
           count(DISTINCT c.session_id) AS num_sessions,
           avg({_DURATION.format(start='c.session_start', end='c.session_end')})
               AS avg_session_duration,
           avg(f.checked_bags) AS avg_bags
    FROM cohort c LEFT JOIN flights f ON c.trip_id = f.trip_id
    GROUP BY c.user_id
),
trip_m AS (
    SELECT v.user_id,
           count(DISTINCT v.trip_id) AS num_trips,
           sum(CASE WHEN v.flight_booked AND f.return_flight_booked THEN 2
                    WHEN v.flight_booked THEN 1 ELSE 0 END) AS num_flights,
           coalesce(sum(h.hotel_per_room_usd
                        * CASE WHEN h.nights < 0 THEN 1 ELSE h.nights END
                        * h.rooms * (1 - coalesce(v.hotel_discount_amount, 0))), 0)
               AS money_spent_hotel,
           avg(trunc(date_diff('microsecond', v.session_end, f.departure_time)
                     / 86400000000.0)) AS time_after_booking,
           avg({_HAVERSINE.format(lat1='u.home_airport_lat', lon1='u.home_airport_lon',
                                  lat2='f.destination_airport_lat',
                                  lon2='f.destination_airport_lon')}) AS avg_km_flown
    FROM valid v
    LEFT JOIN flights f ON v.trip_id = f.trip_id
    LEFT JOIN hotels h ON v.trip_id = h.trip_id
    LEFT JOIN users u ON v.user_id = u.user_id
    GROUP BY v.user_id
),
stays AS (
    SELECT c.user_id,
           floor(date_diff('microsecond', h.check_in_time, h.check_out_time)
                 / 86400000000.0) AS stay_nights
    FROM cohort c JOIN hotels h ON c.trip_id = h.trip_id
    WHERE h.check_in_time IS NOT NULL AND h.check_out_time IS NOT NULL
),
nights AS (
    SELECT a.user_id, coalesce(avg(s.stay_nights), 0) AS avg_nights_per_trip
    FROM active a LEFT JOIN stays s ON a.user_id = s.user_id
    GROUP BY a.user_id
),
user_metrics AS (
    SELECT s.user_id,
           CAST(coalesce(s.num_clicks, 0) AS BIGINT) AS num_clicks,
           CAST(coalesce(s.num_sessions, 0) AS BIGINT) AS num_sessions,
           CAST(coalesce(s.avg_session_duration, 0) AS DOUBLE) AS avg_session_duration,
           CAST(coalesce(s.avg_bags, 0) AS DOUBLE) AS avg_bags,
           {_AGE.format(b='u.birthdate')} AS age,
           u.birthdate, u.gender, u.married, u.has_children, u.home_country,
           u.home_city, u.home_airport,
           CAST(coalesce(t.num_trips, 0) AS BIGINT) AS num_trips,
           CAST(coalesce(t.num_flights, 0) AS BIGINT) AS num_flights,
           CAST(coalesce(t.money_spent_hotel, 0) AS DOUBLE) AS money_spent_hotel,
           CAST(coalesce(t.time_after_booking, 0) AS DOUBLE) AS time_after_booking,
           CAST(coalesce(t.avg_km_flown, 0) AS DOUBLE) AS avg_km_flown
    FROM session_m s
    LEFT JOIN users u ON s.user_id = u.user_id
    LEFT JOIN trip_m t ON s.user_id = t.user_id
),
user_perks AS (
    SELECT *,
           CASE WHEN NOT coalesce(num_trips > 0, false) THEN '30% off first travel'
                WHEN age < 20 AND has_children THEN 'free child ticket'
                WHEN age < 20 THEN 'discount at special events'
                WHEN age > 60 THEN 'meal voucher'
                WHEN has_children AND avg_bags > 2 THEN 'free child ticket'
                WHEN num_flights > 9 THEN 'free meal'
                ELSE '10% off next trip' END AS perk
    FROM user_metrics
)"""

SESSION_COLUMNS = ("session_id, user_id, trip_id, session_start, session_end, flight_discount, "
                   "hotel_discount, flight_discount_amount, hotel_discount_amount, "
                   "flight_booked, hotel_booked, page_clicks, cancellation")

RECENT_SESSIONS_SQL = f"WITH {_COHORT} SELECT {SESSION_COLUMNS} FROM recent"

ACTIVE_USERS_SQL = f"WITH {_COHORT} SELECT user_id, session_count FROM active"

COHORT_SESSIONS_SQL = f"WITH {_COHORT} SELECT {SESSION_COLUMNS} FROM cohort"

CANCELLED_TRIPS_SQL = f"WITH {_COHORT} SELECT trip_id FROM cancelled"

VALID_TRIP_SESSIONS_SQL = f"WITH {_COHORT} SELECT session_id, user_id, trip_id FROM valid"

VALID_TRIP_SESSIONS_NULL_AWARE_SQL = f"""WITH {_COHORT}
SELECT session_id, user_id, trip_id FROM cohort
WHERE trip_id IS NOT NULL
  AND trip_id NOT IN (SELECT trip_id FROM cohort WHERE cancellation)"""

ENRICHED_SESSIONS_SQL = f"""WITH {_COHORT}
SELECT s.session_id, s.user_id, s.trip_id, s.session_start, s.session_end,
       {_DURATION.format(start='s.session_start', end='s.session_end')} AS session_duration,
       s.page_clicks, s.flight_discount,
       CAST(coalesce(s.flight_discount_amount, 0) AS DOUBLE) AS flight_discount_amount,
       s.hotel_discount,
       CAST(coalesce(s.hotel_discount_amount, 0) AS DOUBLE) AS hotel_discount_amount,
       s.flight_booked, s.hotel_booked, s.cancellation,
       u.birthdate, u.gender, u.married, u.has_children, u.home_country, u.home_city,
       u.home_airport, u.home_airport_lat, u.home_airport_lon, u.sign_up_date,
       f.origin_airport, f.destination, f.destination_airport, f.seats,
       f.return_flight_booked, f.departure_time, f.return_time, f.checked_bags,
       f.trip_airline, f.destination_airport_lat, f.destination_airport_lon,
       f.base_fare_usd, h.hotel_name,
       CASE WHEN h.nights < 0 THEN 1 ELSE h.nights END AS nights,
       h.rooms, h.check_in_time, h.check_out_time,
       h.hotel_per_room_usd AS hotel_price_per_room_night_usd
FROM cohort s
LEFT JOIN users u ON s.user_id = u.user_id
LEFT JOIN flights f ON s.trip_id = f.trip_id
LEFT JOIN hotels h ON s.trip_id = h.trip_id"""

HOTEL_STAYS_SQL = f"""WITH {_COHORT}
SELECT c.session_id, c.user_id, c.trip_id, h.check_in_time, h.check_out_time,
       CAST(floor(date_diff('microsecond', h.check_in_time, h.check_out_time)
                  / 86400000000.0) AS BIGINT) AS stay_nights
FROM cohort c JOIN hotels h ON c.trip_id = h.trip_id
WHERE h.check_in_time IS NOT NULL AND h.check_out_time IS NOT NULL"""

SESSION_METRICS_SQL = f"""WITH {_METRICS}
SELECT user_id, CAST(num_clicks AS BIGINT) AS num_clicks,
       CAST(num_sessions AS BIGINT) AS num_sessions,
       avg_session_duration, avg_bags
FROM session_m"""

TRIP_METRICS_SQL = f"""WITH {_METRICS}
SELECT user_id, CAST(num_trips AS BIGINT) AS num_trips,
       CAST(num_flights AS BIGINT) AS num_flights,
       CAST(money_spent_hotel AS DOUBLE) AS money_spent_hotel,
       CAST(time_after_booking AS DOUBLE) AS time_after_booking,
       CAST(avg_km_flown AS DOUBLE) AS avg_km_flown
FROM trip_m"""

USER_PERKS_SQL = f"WITH {_METRICS} SELECT * FROM user_perks"

USER_NIGHTS_SQL = f"""WITH {_METRICS}
SELECT user_id, CAST(avg_nights_per_trip AS DOUBLE) AS avg_nights_per_trip FROM nights"""

PERKS_WITH_NIGHTS = _METRICS + """,
perks_nights AS (
    SELECT p.*, CAST(n.avg_nights_per_trip AS DOUBLE) AS avg_nights_per_trip
    FROM user_perks p LEFT JOIN nights n ON p.user_id = n.user_id
)"""

PERK_COUNTS_SQL = f"""WITH {_METRICS}
SELECT perk, CAST(count(*) AS BIGINT) AS users FROM user_perks GROUP BY perk"""

PERK_FILE_NAMES_SQL = f"""WITH {_METRICS}
SELECT DISTINCT perk, replace(replace(perk, ' ', '_'), '%', 'percent') AS perk_file
FROM user_perks"""

SPEND_PER_SESSION_SCORES_SQL = f"""WITH {_METRICS}
SELECT user_id, money_spent_hotel / (num_sessions + 1) AS value_score FROM user_perks"""

COHORT_FUNNEL_SQL = f"""WITH {_COHORT}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM sessions) AS raw_rows,
       (SELECT CAST(count(DISTINCT session_id) AS BIGINT) FROM sessions) AS distinct_sessions,
       (SELECT CAST(count(*) AS BIGINT) FROM recent) AS recent_sessions,
       (SELECT CAST(count(*) AS BIGINT) FROM active) AS active_users,
       (SELECT CAST(count(*) AS BIGINT) FROM cohort) AS cohort_sessions,
       (SELECT CAST(count(*) AS BIGINT) FROM cancelled) AS cancelled_trips,
       (SELECT CAST(count(*) AS BIGINT) FROM valid) AS valid_trip_sessions,
       (SELECT CAST(count(DISTINCT trip_id) AS BIGINT) FROM valid) AS valid_trips"""

SESSION_DURATIONS_SQL = f"""SELECT DISTINCT session_id, user_id,
       {_DURATION.format(start='session_start', end='session_end')} AS duration_seconds
FROM sessions"""

USER_AGES_SQL = f"SELECT user_id, {_AGE.format(b='birthdate')} AS age FROM users"

TRIP_LEAD_DAYS_SQL = f"""WITH {_COHORT}
SELECT v.session_id, v.user_id, v.trip_id,
       CAST(trunc(date_diff('microsecond', v.session_end, f.departure_time)
                  / 86400000000.0) AS BIGINT) AS lead_days
FROM valid v JOIN flights f ON v.trip_id = f.trip_id"""

TRIP_DISTANCES_SQL = f"""WITH {_COHORT}
SELECT v.session_id, v.user_id, v.trip_id,
       {_HAVERSINE.format(lat1='u.home_airport_lat', lon1='u.home_airport_lon',
                          lat2='f.destination_airport_lat', lon2='f.destination_airport_lon')}
           AS distance_km
FROM valid v JOIN flights f ON v.trip_id = f.trip_id
LEFT JOIN users u ON v.user_id = u.user_id"""


def _null_profile_sql(table: str, columns: list[tuple[str, bool]], source: str) -> str:
    parts = []
    for name, is_double in columns:
        missing = f"({name} IS NULL OR isnan({name}))" if is_double else f"{name} IS NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                     f"100.0 * count(*) FILTER (WHERE {missing}) / count(*) AS null_percent "
                     f"FROM {source}")
    return " UNION ALL ".join(parts)


_USERS_COLS = [("user_id", False), ("birthdate", False), ("gender", False), ("married", False),
               ("has_children", False), ("home_country", False), ("home_city", False),
               ("home_airport", False), ("home_airport_lat", True), ("home_airport_lon", True),
               ("sign_up_date", False)]
_SESSIONS_COLS = [("session_id", False), ("user_id", False), ("trip_id", False),
                  ("session_start", False), ("session_end", False), ("flight_discount", False),
                  ("hotel_discount", False), ("flight_discount_amount", True),
                  ("hotel_discount_amount", True), ("flight_booked", False),
                  ("hotel_booked", False), ("page_clicks", False), ("cancellation", False)]
_FLIGHTS_COLS = [("trip_id", False), ("origin_airport", False), ("destination", False),
                 ("destination_airport", False), ("seats", False),
                 ("return_flight_booked", False), ("departure_time", False),
                 ("return_time", False), ("checked_bags", False), ("trip_airline", False),
                 ("destination_airport_lat", True), ("destination_airport_lon", True),
                 ("base_fare_usd", True)]
_HOTELS_COLS = [("trip_id", False), ("hotel_name", False), ("nights", False), ("rooms", False),
                ("check_in_time", False), ("check_out_time", False),
                ("hotel_per_room_usd", True)]

SOURCE_NULL_PROFILE_SQL = "SELECT *, null_percent > 5 AS flagged FROM (" + " UNION ALL ".join([
    _null_profile_sql("users", _USERS_COLS, "users"),
    _null_profile_sql("sessions", _SESSIONS_COLS, "sessions"),
    _null_profile_sql("flights", _FLIGHTS_COLS, "flights"),
    _null_profile_sql("hotels", _HOTELS_COLS, "hotels"),
]) + ")"

_PERK_NIGHT_COLS = [("user_id", False), ("num_clicks", False), ("num_sessions", False),
                    ("avg_session_duration", True), ("avg_bags", True), ("age", True),
                    ("birthdate", False), ("gender", False), ("married", False),
                    ("has_children", False), ("home_country", False), ("home_city", False),
                    ("home_airport", False), ("num_trips", False), ("num_flights", False),
                    ("money_spent_hotel", True), ("time_after_booking", True),
                    ("avg_km_flown", True), ("perk", False), ("avg_nights_per_trip", True)]

NULL_PROFILE_SQL = (f"WITH {PERKS_WITH_NIGHTS} SELECT column_name, null_percent, "
                    f"null_percent > 5 AS flagged FROM ("
                    + _null_profile_sql("t", _PERK_NIGHT_COLS, "perks_nights") + ")")


def _clean_features_sql() -> str:
    doubles = ["avg_session_duration", "avg_bags", "age", "money_spent_hotel",
               "time_after_booking", "avg_km_flown", "avg_nights_per_trip"]
    strings = ["gender", "home_country", "perk"]
    stats = ["count(*) AS n"]
    for c in doubles:
        stats.append(f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}_m")
        stats.append(f"median({c}) AS {c}_med")
    for c in strings:
        stats.append(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}_m")

    def filled(c: str) -> str:
        if c in doubles:
            return (f"CASE WHEN 100.0 * {c}_m / n > 5 THEN coalesce({c}, {c}_med) "
                    f"ELSE {c} END AS {c}")
        if c in strings:
            return f"CASE WHEN 100.0 * {c}_m / n > 5 THEN coalesce({c}, 'Unknown') ELSE {c} END AS {c}"
        return c

    order = ["user_id", "num_clicks", "num_sessions", "avg_session_duration", "avg_bags", "age",
             "birthdate", "gender", "married", "has_children", "home_country", "num_trips",
             "num_flights", "money_spent_hotel", "time_after_booking", "avg_km_flown", "perk",
             "avg_nights_per_trip"]
    encode = {
        "gender": "CAST(CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS INTEGER) AS gender",
        "married": "CAST(CASE WHEN married THEN 1 ELSE 0 END AS INTEGER) AS married",
        "has_children": "CAST(CASE WHEN has_children THEN 1 ELSE 0 END AS INTEGER) AS has_children",
        "home_country": "CAST(CASE WHEN home_country = 'canada' THEN 1 ELSE 0 END AS INTEGER) "
                        "AS home_country",
    }
    return (f"{PERKS_WITH_NIGHTS},\n"
            f"fill_stats AS (SELECT {', '.join(stats)} FROM perks_nights),\n"
            f"imputed AS (SELECT {', '.join(filled(c) for c in order)} "
            f"FROM perks_nights, fill_stats),\n"
            f"clean AS (SELECT {', '.join(encode.get(c, c) for c in order)} FROM imputed)")


CLEAN_CTES = _clean_features_sql()

CLEAN_FEATURES = "WITH " + CLEAN_CTES

CLEAN_USER_FEATURES_SQL = CLEAN_FEATURES + " SELECT * FROM clean"

USERS_BY_PERK_EXPORT_SQL = f"""WITH {_METRICS}
SELECT user_id, perk, replace(replace(perk, ' ', '_'), '%', 'percent') AS perk_file
FROM user_perks"""
