WITH open_versions AS (FROM worker_versions WHERE valid_to IS NULL),
results (table_name, column_name, test_name, failures) AS (
    SELECT 'fact_bookings', 'requested_date', 'not_null', count(*) - count(requested_date)
    FROM booking_facts
    UNION ALL SELECT 'metrics_daily', 'date', 'not_null', count(*) - count(date) FROM daily_metrics
    UNION ALL SELECT 'metrics_daily', 'city', 'not_null', count(*) - count(city) FROM daily_metrics
    UNION ALL SELECT 'dim_worker_history', 'worker_id', 'not_null', count(*) - count(worker_id)
    FROM worker_versions
    UNION ALL SELECT 'dim_worker_history', 'valid_from', 'not_null', count(*) - count(valid_from)
    FROM worker_versions
    UNION ALL SELECT 'fact_bookings', 'customer_id', 'relationships', count(customer_id)
    FROM booking_facts ANTI JOIN current_customers USING (customer_id)
    UNION ALL SELECT 'fact_bookings', 'worker_id', 'relationships', count(worker_id)
    FROM booking_facts ANTI JOIN current_workers USING (worker_id)
    UNION ALL SELECT 'dim_customer', 'customer_id', 'not_null', count(*) - count(customer_id)
    FROM current_customers
    UNION ALL SELECT 'dim_customer', 'customer_id', 'unique', count(customer_id)
    FROM (SELECT customer_id FROM current_customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_worker', 'worker_id', 'not_null', count(*) - count(worker_id)
    FROM current_workers
    UNION ALL SELECT 'dim_worker', 'worker_id', 'unique', count(worker_id)
    FROM (SELECT worker_id FROM current_workers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fact_bookings', 'booking_id', 'not_null', count(*) - count(booking_id)
    FROM booking_facts
    UNION ALL SELECT 'fact_bookings', 'booking_id', 'unique', count(booking_id)
    FROM (SELECT booking_id FROM booking_facts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_worker_current', 'worker_id', 'not_null', count(*) - count(worker_id)
    FROM open_versions
    UNION ALL SELECT 'dim_worker_current', 'worker_id', 'unique', count(worker_id)
    FROM (SELECT worker_id FROM open_versions GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
