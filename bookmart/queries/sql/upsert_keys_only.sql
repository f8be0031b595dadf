SELECT * FROM raw_customers
UNION ALL BY NAME
SELECT DISTINCT customer_id
FROM (SELECT trim(customer_id, ' ') AS customer_id FROM booking_changes)
ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
