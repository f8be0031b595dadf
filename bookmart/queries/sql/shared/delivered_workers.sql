SELECT fields[1] AS worker_id, fields[2] AS worker_name, fields[3] AS worker_type,
       fields[4] AS city, lower(fields[5]) = 'true' AS is_active,
       TRY_CAST(fields[6] AS TIMESTAMP) AS created_at,
       TRY_CAST(fields[7] AS TIMESTAMP) AS updated_at
FROM csv_records
WHERE source_name = 'workers' AND reason IS NULL
