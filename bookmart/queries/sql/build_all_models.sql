SELECT 'stg_customers' AS model_name, 'view' AS kind, count(*) AS row_count FROM current_customers
UNION ALL SELECT 'stg_workers', 'view', count(*) FROM current_workers
UNION ALL SELECT 'stg_bookings', 'view', count(*) FROM current_bookings
UNION ALL SELECT 'stg_weather', 'view', count(*) FROM raw_weather
UNION ALL SELECT 'dim_customer', 'table', count(*) FROM current_customers
UNION ALL SELECT 'dim_worker', 'table', count(*) FROM current_workers
UNION ALL SELECT 'dim_worker_history', 'table', count(*) FROM worker_versions
UNION ALL SELECT 'dim_worker_current', 'table', count(DISTINCT worker_id) FROM worker_versions
UNION ALL SELECT 'fact_bookings', 'incremental', count(*) FROM booking_facts
UNION ALL SELECT 'metrics_daily', 'table', count(*) FROM daily_metrics
UNION ALL SELECT 'anomalies_daily', 'table', count(*) FROM daily_scores
