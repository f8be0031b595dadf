SELECT booking_id, b.customer_id, b.worker_id, b.city, channel, status, price, requested_date,
       full_name AS customer_name, email AS customer_email, c.city AS customer_city,
       worker_name, worker_type, w.city AS worker_city, is_active AS worker_is_active
FROM booking_facts b
LEFT JOIN current_customers c ON c.customer_id = b.customer_id
LEFT JOIN current_workers w ON w.worker_id = b.worker_id
