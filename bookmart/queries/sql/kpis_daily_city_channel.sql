SELECT requested_date AS date, city, channel, count(*) AS bookings_total,
       sum(is_completed)::BIGINT AS bookings_completed,
       sum(is_canceled)::BIGINT AS bookings_canceled,
       (20000 * bookings_completed // bookings_total + 1) // 2 / 100 AS fill_rate_pct,
       (20000 * bookings_canceled // bookings_total + 1) // 2 / 100 AS cancellation_rate_pct,
       avg(minutes_to_assign) AS avg_minutes_to_assign,
       avg(minutes_to_complete) AS avg_minutes_to_complete,
       coalesce(sum(price) FILTER (status = 'completed'), 0)::DECIMAL(20, 2) AS revenue
FROM booking_facts
GROUP BY 1, 2, 3
