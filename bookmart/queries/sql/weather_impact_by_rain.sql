WITH bands AS (
    SELECT b.city,
           CASE WHEN precipitation IS NULL OR isnan(precipitation) THEN 'unknown'
                WHEN precipitation < 1 THEN 'dry' WHEN precipitation < 10 THEN 'light' ELSE 'heavy'
           END AS rain_band,
           count(DISTINCT requested_date) AS day_count, count(*) AS bookings_total,
           sum(is_canceled)::BIGINT AS bookings_canceled,
           bookings_total / day_count AS bookings_per_day,
           (20000 * bookings_canceled // bookings_total + 1) // 2 / 100 AS cancellation_rate_pct
    FROM booking_facts b LEFT JOIN latest_weather w ON w.city = b.city AND w.date = requested_date
    WHERE requested_date IS NOT NULL AND b.city IS NOT NULL
    GROUP BY 1, 2
)
SELECT b.*, b.bookings_per_day / dry.bookings_per_day AS demand_vs_dry
FROM bands b LEFT JOIN bands dry ON dry.city = b.city AND dry.rain_band = 'dry'
