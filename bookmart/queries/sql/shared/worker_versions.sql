SELECT * EXCLUDE (run_no), updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY worker_id ORDER BY run_no) AS valid_to
FROM (
    SELECT * FROM worker_extracts
    WHERE worker_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY worker_id, run_no
        ORDER BY updated_at DESC, worker_name DESC, worker_type DESC, city DESC, is_active DESC,
                 created_at DESC
    ) = 1
) seen
WHERE NOT EXISTS (
    SELECT 1 FROM worker_extracts earlier
    WHERE earlier.worker_id = seen.worker_id AND earlier.run_no < seen.run_no
      AND earlier.updated_at >= seen.updated_at
)
