SELECT city, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
       latitude, longitude
FROM (SELECT *, date - row_number() OVER (PARTITION BY city ORDER BY date)::INTEGER AS run
      FROM missing_weather_days)
GROUP BY city, latitude, longitude, run
