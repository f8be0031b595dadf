SELECT response_id, day_no::INTEGER AS day_no, city,
       CASE WHEN regexp_full_match(spelled, '\d{4}-\d\d-\d\d') THEN TRY_CAST(spelled AS DATE) END
           AS date,
       temp_max, temp_min, precipitation, windspeed_max, fetched_at AS updated_at
FROM (
    SELECT response_id, city, fetched_at,
           generate_subscripts(answer ->> '$.daily.time[*]', 1) AS day_no,
           unnest(answer ->> '$.daily.time[*]') AS spelled,
           unnest(answer ->> '$.daily.temperature_2m_max[*]')::DOUBLE AS temp_max,
           unnest(answer ->> '$.daily.temperature_2m_min[*]')::DOUBLE AS temp_min,
           unnest(answer ->> '$.daily.precipitation_sum[*]')::DOUBLE AS precipitation,
           unnest(answer ->> '$.daily.windspeed_10m_max[*]')::DOUBLE AS windspeed_max
    FROM response_outcomes
    WHERE outcome = 'ok'
)
