-- User perks in Spark SQL: one metrics-and-perk row per active customer.
-- Parameters: :cutoff (timestamp text), :as_of (date text), :more_than (integer).
-- Views: users, sessions, flights, hotels.
WITH recent AS (
    SELECT DISTINCT session_id, user_id, trip_id, session_start, session_end, page_clicks,
           flight_booked, cancellation, hotel_discount_amount
    FROM sessions
    WHERE session_start > CAST(:cutoff AS TIMESTAMP_NTZ)
),
activity AS (
    SELECT user_id,
           count(*) AS num_sessions,
           sum(page_clicks) AS num_clicks,
           avg(timestampdiff(MICROSECOND, session_start, session_end) / 1e6)
               AS avg_session_duration
    FROM recent
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING count(*) > :more_than
),
trips AS (
    SELECT r.session_id, r.user_id, r.trip_id, r.session_end, r.flight_booked,
           r.cancellation, r.hotel_discount_amount,
           f.return_flight_booked, f.departure_time, f.checked_bags,
           f.destination_airport_lat, f.destination_airport_lon,
           h.nights, h.rooms, h.hotel_per_room_usd
    FROM recent r
    LEFT SEMI JOIN activity a ON r.user_id = a.user_id
    LEFT JOIN flights f ON r.trip_id = f.trip_id
    LEFT JOIN hotels h ON r.trip_id = h.trip_id
    WHERE r.trip_id IS NOT NULL
),
bags AS (
    SELECT user_id, avg(checked_bags) AS avg_bags FROM trips GROUP BY user_id
),
valid AS (
    SELECT t.* FROM trips t
    LEFT ANTI JOIN (SELECT DISTINCT trip_id FROM trips WHERE cancellation) c
        ON t.trip_id = c.trip_id
),
trip_m AS (
    SELECT v.user_id,
           count(DISTINCT v.trip_id) AS num_trips,
           sum(CASE WHEN v.flight_booked AND v.return_flight_booked THEN 2
                    WHEN v.flight_booked THEN 1 ELSE 0 END) AS num_flights,
           coalesce(sum(v.hotel_per_room_usd
                        * CASE WHEN v.nights < 0 THEN 1 ELSE v.nights END
                        * v.rooms * (1 - coalesce(v.hotel_discount_amount, 0))), 0D)
               AS money_spent_hotel,
           avg(CAST(sign(timestampdiff(MICROSECOND, v.session_end, v.departure_time))
                    * floor(abs(timestampdiff(MICROSECOND, v.session_end, v.departure_time))
                            / 86400000000D) AS BIGINT)) AS time_after_booking,
           avg(2 * 6371D * asin(CASE WHEN root > 1 THEN 1D ELSE root END)) AS avg_km_flown
    FROM (
        -- least() would skip a NULL root and turn a missing coordinate into 1.
        SELECT v.*, sqrt(
                   pow(sin(radians(v.destination_airport_lat - u.home_airport_lat) / 2), 2)
                   + cos(radians(u.home_airport_lat)) * cos(radians(v.destination_airport_lat))
                     * pow(sin(radians(v.destination_airport_lon - u.home_airport_lon) / 2), 2))
                   AS root
        FROM valid v LEFT JOIN users u ON v.user_id = u.user_id
    ) v
    GROUP BY v.user_id
),
metrics AS (
    SELECT a.user_id,
           coalesce(a.num_clicks, 0) AS num_clicks,
           a.num_sessions,
           coalesce(a.avg_session_duration, 0D) AS avg_session_duration,
           coalesce(b.avg_bags, 0D) AS avg_bags,
           CAST(year(CAST(:as_of AS DATE)) - year(u.birthdate)
                - CASE WHEN month(CAST(:as_of AS DATE)) < month(u.birthdate)
                         OR (month(CAST(:as_of AS DATE)) = month(u.birthdate)
                             AND day(CAST(:as_of AS DATE)) < day(u.birthdate))
                       THEN 1 ELSE 0 END AS DOUBLE) AS age,
           u.birthdate, u.gender, u.married, u.has_children, u.home_country, u.home_city,
           u.home_airport,
           coalesce(t.num_trips, 0) AS num_trips,
           coalesce(t.num_flights, 0) AS num_flights,
           coalesce(t.money_spent_hotel, 0D) AS money_spent_hotel,
           coalesce(t.time_after_booking, 0D) AS time_after_booking,
           coalesce(t.avg_km_flown, 0D) AS avg_km_flown
    FROM activity a
    LEFT JOIN bags b ON a.user_id = b.user_id
    LEFT JOIN users u ON a.user_id = u.user_id
    LEFT JOIN trip_m t ON a.user_id = t.user_id
)
SELECT *,
       CASE WHEN NOT coalesce(num_trips > 0, false) THEN '30% off first travel'
            WHEN coalesce(age < 20 AND has_children, false) THEN 'free child ticket'
            WHEN coalesce(age < 20, false) THEN 'discount at special events'
            WHEN coalesce(age > 60, false) THEN 'meal voucher'
            WHEN coalesce(has_children AND avg_bags > 2, false) THEN 'free child ticket'
            WHEN coalesce(num_flights > 9, false) THEN 'free meal'
            ELSE '10% off next trip' END AS perk
FROM metrics
