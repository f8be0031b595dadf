SELECT worker_id, worker_name, worker_type, city, is_active, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY worker_id ORDER BY updated_at) AS valid_to,
       (valid_to IS NULL)::INTEGER AS is_current
FROM (
    SELECT * FROM worker_extracts
    WHERE worker_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY worker_id, updated_at
        ORDER BY run_no, worker_name DESC, worker_type DESC, city DESC, is_active DESC
    ) = 1
)
