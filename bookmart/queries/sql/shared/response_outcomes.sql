SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_array_length(answer, '$.daily.time'), 0) = 0 THEN 'no_data'
            WHEN 4 = len(list_filter(
                json_extract(answer, ['$.daily.temperature_2m_max', '$.daily.temperature_2m_min',
                                      '$.daily.precipitation_sum', '$.daily.windspeed_10m_max']),
                lambda measure:
                    json_array_length(measure) = json_array_length(answer, '$.daily.time')
                    AND NOT regexp_matches(measure::VARCHAR, '.["\[{tf]')
            )) THEN 'ok'
            ELSE 'incomplete'
       END AS outcome
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS answer FROM weather_responses)
