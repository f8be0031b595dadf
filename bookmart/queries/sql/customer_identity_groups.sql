WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT customer_id, unnest(['email', 'phone']) AS kind,
               unnest([trim(email, ' '), phone]) AS contact
        FROM current_customers
        WHERE customer_id IS NOT NULL
    )
    WHERE contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10
),
reach (customer_id, member) AS (
    SELECT customer_id, customer_id FROM current_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN contacts a ON a.customer_id = member JOIN contacts b USING (kind, contact)
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
