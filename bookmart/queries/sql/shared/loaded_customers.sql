WITH offered AS (
    SELECT * FROM delivered_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC, full_name DESC, email DESC, phone DESC, city DESC, created_at DESC
    ) = 1
)
SELECT unnest(if(offered.updated_at >= stored.updated_at, offered, stored))
FROM raw_customers stored LEFT JOIN offered ON offered.customer_id = stored.customer_id
UNION ALL
SELECT * FROM delivered_customers ANTI JOIN raw_customers USING (customer_id)
