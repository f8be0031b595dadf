WITH versions AS (
    SELECT worker_id FROM worker_versions
    UNION ALL
    SELECT DISTINCT worker_id FROM loaded_workers w
    ANTI JOIN worker_versions v ON v.worker_id = w.worker_id AND v.valid_from >= w.updated_at
    WHERE worker_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM loaded_customers
UNION ALL SELECT 'raw_workers', count(*) FROM loaded_workers
UNION ALL SELECT 'raw_bookings', count(*) FROM loaded_bookings
UNION ALL SELECT 'raw_weather', count(*) FROM loaded_weather
UNION ALL SELECT 'dim_customer', count(DISTINCT [trim(customer_id, ' ')]) FROM loaded_customers
UNION ALL SELECT 'dim_worker', count(DISTINCT [trim(worker_id, ' ')]) FROM loaded_workers
UNION ALL SELECT 'dim_worker_history', count(*) FROM versions
UNION ALL SELECT 'dim_worker_current', count(DISTINCT worker_id) FROM versions
UNION ALL SELECT 'fact_bookings', count(DISTINCT [trim(booking_id, ' ')]) FROM loaded_bookings
UNION ALL SELECT 'metrics_daily', count(*) FROM loaded_metrics
UNION ALL SELECT 'anomalies_daily', count(*) FROM loaded_metrics
