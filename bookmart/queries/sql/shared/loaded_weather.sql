WITH offered AS (
    SELECT * EXCLUDE (response_id, day_no) FROM response_readings
    QUALIFY date IS NULL OR row_number() OVER (
        PARTITION BY city, date
        ORDER BY updated_at DESC, temp_max DESC, temp_min DESC, precipitation DESC,
                 windspeed_max DESC
    ) = 1
)
SELECT unnest(if(offered.updated_at >= stored.updated_at, offered, stored))
FROM raw_weather stored
LEFT JOIN offered ON offered.city = stored.city AND offered.date = stored.date
UNION ALL
SELECT * FROM offered ANTI JOIN raw_weather USING (city, date)
