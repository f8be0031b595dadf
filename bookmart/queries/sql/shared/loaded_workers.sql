WITH offered AS (
    SELECT * FROM delivered_workers
    QUALIFY row_number() OVER (
        PARTITION BY worker_id
        ORDER BY updated_at DESC, worker_name DESC, worker_type DESC, city DESC, is_active DESC,
                 created_at DESC
    ) = 1
)
SELECT unnest(if(offered.updated_at >= stored.updated_at, offered, stored))
FROM raw_workers stored LEFT JOIN offered ON offered.worker_id = stored.worker_id
UNION ALL
SELECT * FROM delivered_workers ANTI JOIN raw_workers USING (worker_id)
