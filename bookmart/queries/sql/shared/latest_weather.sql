SELECT * FROM raw_weather
QUALIFY row_number() OVER (
    PARTITION BY city, date
    ORDER BY updated_at DESC, temp_max DESC, temp_min DESC, precipitation DESC,
             windspeed_max DESC
) = 1
