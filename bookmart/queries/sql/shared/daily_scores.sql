SELECT date, city, bookings_total,
       avg(bookings_total) OVER baseline AS ma30,
       stddev_samp(bookings_total) OVER baseline AS sd30,
       CASE WHEN sd30 > 1e-9 THEN (bookings_total - ma30) / sd30 ELSE 0 END AS zscore,
       round(abs(zscore), 11) >= 3 AS is_anomaly
FROM daily_metrics
WINDOW baseline AS (PARTITION BY city ORDER BY date ROWS 30 PRECEDING EXCLUDE CURRENT ROW)
