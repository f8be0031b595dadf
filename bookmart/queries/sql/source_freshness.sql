WITH stored (table_name, updated_at) AS (
    SELECT 'raw_customers', updated_at FROM raw_customers
    UNION ALL SELECT 'raw_workers', updated_at FROM raw_workers
    UNION ALL SELECT 'raw_bookings', updated_at FROM raw_bookings
    UNION ALL SELECT 'raw_weather', updated_at FROM raw_weather
)
SELECT table_name, max(updated_at) FILTER (updated_at <= '2025-07-01') AS last_updated_at,
       date_diff('microsecond', last_updated_at, TIMESTAMP '2025-07-01') // 1000000 AS age_seconds,
       count(*) FILTER (updated_at > '2025-07-01') AS future_rows,
       count(stored.table_name) - count(updated_at) AS undated_rows,
       CASE WHEN age_seconds <= 43200 THEN 'pass' WHEN age_seconds <= 86400 THEN 'warn'
            ELSE 'error' END AS status
FROM unnest(['raw_customers', 'raw_workers', 'raw_bookings', 'raw_weather']) names (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
