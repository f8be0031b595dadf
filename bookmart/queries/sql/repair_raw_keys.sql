WITH ranked AS (
    SELECT 'raw_customers' AS table_name, customer_id AS key_value, NULL::DATE AS key_date,
           updated_at, customer_id IS NULL AS lacks_key,
           rank() OVER (
               PARTITION BY customer_id
               ORDER BY updated_at DESC, full_name DESC, lower(email) DESC, phone DESC, city DESC,
                        created_at DESC, email DESC
           ) AS standing
    FROM raw_customers
    UNION ALL
    SELECT 'raw_workers', worker_id, NULL, updated_at, worker_id IS NULL,
           rank() OVER (
               PARTITION BY worker_id
               ORDER BY updated_at DESC, worker_name DESC, worker_type DESC, city DESC,
                        is_active DESC, created_at DESC
           )
    FROM raw_workers
    UNION ALL
    SELECT 'raw_bookings', booking_id, NULL, updated_at, booking_id IS NULL,
           rank() OVER (
               PARTITION BY booking_id
               ORDER BY updated_at DESC, trim(customer_id, ' ') DESC, trim(worker_id, ' ') DESC,
                        city DESC, channel DESC, lower(status) DESC, price DESC, requested_at DESC,
                        assigned_at DESC, completed_at DESC, canceled_at DESC,
                        customer_id DESC, worker_id DESC, status DESC
           )
    FROM raw_bookings
    UNION ALL
    SELECT 'raw_weather', city, date, updated_at, city IS NULL OR date IS NULL,
           rank() OVER (
               PARTITION BY city, date
               ORDER BY updated_at DESC, temp_max DESC, temp_min DESC, precipitation DESC,
                        windspeed_max DESC
           )
    FROM raw_weather
)
SELECT table_name, key_value, key_date, updated_at,
       CASE WHEN lacks_key THEN 'null_key' WHEN standing = 1 THEN 'repeat' ELSE 'superseded' END
           AS reason
FROM ranked
QUALIFY lacks_key
     OR row_number() OVER (PARTITION BY table_name, key_value, key_date ORDER BY standing) > 1
