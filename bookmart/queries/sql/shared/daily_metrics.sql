SELECT days.*, temp_max, temp_min, precipitation, windspeed_max
FROM (
    SELECT requested_date AS date, city, count(*) AS bookings_total,
           sum(is_completed)::BIGINT AS bookings_completed,
           sum(is_canceled)::BIGINT AS bookings_canceled,
           (20000 * bookings_completed // bookings_total + 1) // 2 / 100 AS fill_rate_pct,
           avg(minutes_to_assign) AS avg_minutes_to_assign,
           avg(minutes_to_complete) AS avg_minutes_to_complete
    FROM booking_facts
    GROUP BY 1, 2
) days
LEFT JOIN raw_weather USING (city, date)
