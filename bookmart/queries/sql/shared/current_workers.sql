SELECT * FROM (SELECT * REPLACE (trim(worker_id, ' ') AS worker_id) FROM raw_workers)
QUALIFY row_number() OVER (
    PARTITION BY worker_id
    ORDER BY updated_at DESC, worker_name DESC, worker_type DESC, city DESC, is_active DESC,
             created_at DESC
) = 1
