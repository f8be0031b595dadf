SELECT city, latitude, longitude, time_zone, min(date) AS start_date, max(date) AS end_date,
       count(*) AS missing_days,
       'temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max' AS daily
FROM missing_weather_days
GROUP BY ALL
