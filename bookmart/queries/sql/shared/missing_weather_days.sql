SELECT * FROM (
    SELECT *, DATE '2024-12-05' + unnest(range(201))::INTEGER AS date FROM service_cities
)
ANTI JOIN raw_weather USING (city, date)
