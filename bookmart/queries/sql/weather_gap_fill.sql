SELECT d.*, w.date AS weather_date, (d.date - w.date)::INTEGER AS days_stale,
       temp_max, temp_min, precipitation, windspeed_max
FROM city_day_counts d
LEFT JOIN latest_weather w ON w.city = d.city AND w.date BETWEEN d.date - 7 AND d.date
QUALIFY row_number() OVER (PARTITION BY d.city, d.date ORDER BY w.date DESC) = 1
