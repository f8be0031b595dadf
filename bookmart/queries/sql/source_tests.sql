WITH results (table_name, column_name, test_name, failures) AS (
    SELECT 'raw_bookings', 'updated_at', 'not_null', count(*) - count(updated_at) FROM raw_bookings
    UNION ALL SELECT 'raw_customers', 'customer_id', 'not_null', count(*) - count(customer_id)
    FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'customer_id', 'unique', count(customer_id)
    FROM (SELECT customer_id FROM raw_customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_workers', 'worker_id', 'not_null', count(*) - count(worker_id)
    FROM raw_workers
    UNION ALL SELECT 'raw_workers', 'worker_id', 'unique', count(worker_id)
    FROM (SELECT worker_id FROM raw_workers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_bookings', 'booking_id', 'not_null', count(*) - count(booking_id)
    FROM raw_bookings
    UNION ALL SELECT 'raw_bookings', 'booking_id', 'unique', count(booking_id)
    FROM (SELECT booking_id FROM raw_bookings GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
