WITH calendar AS (
    SELECT city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM city_day_counts
    GROUP BY city
)
SELECT *,
       avg(bookings_total) OVER baseline AS ma30,
       stddev_samp(bookings_total) OVER baseline AS sd30,
       (bookings_total - ma30) / nullif(sd30, 0) AS zscore,
       if(zscore > 0, 'surge', 'drop') AS direction
FROM (SELECT date, city, coalesce(bookings_total, 0) AS bookings_total
      FROM calendar LEFT JOIN city_day_counts USING (city, date))
WINDOW baseline AS (PARTITION BY city ORDER BY date ROWS 30 PRECEDING EXCLUDE CURRENT ROW)
QUALIFY sd30 > 1e-9 AND round(abs(zscore), 11) >= 3
