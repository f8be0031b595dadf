SELECT *,
       avg(bookings_total) OVER baseline AS ma30,
       stddev_samp(bookings_total) OVER baseline AS sd30,
       (bookings_total - ma30) / nullif(sd30, 0) AS zscore
FROM city_day_counts
WINDOW baseline AS (PARTITION BY city ORDER BY date ROWS 30 PRECEDING EXCLUDE CURRENT ROW)
QUALIFY sd30 > 1e-9 AND round(abs(zscore), 11) >= 3
