SELECT * FROM (
    SELECT * REPLACE (trim(customer_id, ' ') AS customer_id, lower(email) AS email)
    FROM raw_customers
)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, full_name DESC, email DESC, phone DESC, city DESC, created_at DESC
) = 1
