SELECT booking_id, 'customer_id' AS column_name, customer_id AS missing_id, requested_date, city
FROM booking_facts ANTI JOIN current_customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT booking_id, 'worker_id', worker_id, requested_date, city
FROM booking_facts ANTI JOIN current_workers USING (worker_id)
WHERE worker_id IS NOT NULL
