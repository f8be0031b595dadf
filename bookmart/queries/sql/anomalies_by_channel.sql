SELECT *,
       avg(metric_value) OVER baseline AS ma30,
       stddev_samp(metric_value) OVER baseline AS sd30,
       (metric_value - ma30) / nullif(sd30, 0) AS zscore
FROM (
    SELECT requested_date AS date, city, channel,
           unnest(['bookings_total', 'bookings_canceled']) AS metric_name,
           unnest([count(*), sum(is_canceled)::BIGINT]) AS metric_value
    FROM booking_facts
    WHERE requested_date IS NOT NULL
    GROUP BY 1, 2, 3
)
WINDOW baseline AS (
    PARTITION BY city, channel, metric_name ORDER BY date ROWS 30 PRECEDING EXCLUDE CURRENT ROW
)
QUALIFY sd30 > 1e-9 AND round(abs(zscore), 11) >= 3
