WITH keyed (table_name, key_value, key_date, whole_row, updated_at) AS (
    SELECT 'raw_customers', customer_id, NULL::DATE, to_json(t), updated_at FROM raw_customers t
    UNION ALL SELECT 'raw_workers', worker_id, NULL, to_json(t), updated_at FROM raw_workers t
    UNION ALL SELECT 'raw_bookings', booking_id, NULL, to_json(t), updated_at FROM raw_bookings t
    UNION ALL SELECT 'raw_weather', city, date, to_json(t), updated_at FROM raw_weather t
    WHERE date IS NOT NULL
)
SELECT table_name, key_value, key_date, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows, max(updated_at) AS latest_updated_at
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
