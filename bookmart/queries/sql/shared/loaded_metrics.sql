WITH days AS (
    SELECT requested_at::DATE AS date, city, count(*) AS bookings_total,
           count(*) FILTER (status = 'completed') AS bookings_completed,
           count(*) FILTER (status = 'canceled') AS bookings_canceled,
           (20000 * bookings_completed // bookings_total + 1) // 2 / 100 AS fill_rate_pct,
           avg(date_diff('minute', requested_at, assigned_at)) AS avg_minutes_to_assign,
           avg(date_diff('minute', assigned_at, completed_at)) AS avg_minutes_to_complete
    FROM bookings_after_load
    GROUP BY date, city
)
SELECT days.*, temp_max, temp_min, precipitation, windspeed_max
FROM days LEFT JOIN loaded_weather USING (city, date)
