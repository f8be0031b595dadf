SELECT fields[1] AS customer_id, fields[2] AS full_name, fields[3] AS email, fields[4] AS phone,
       fields[5] AS city, TRY_CAST(fields[6] AS TIMESTAMP) AS created_at,
       TRY_CAST(fields[7] AS TIMESTAMP) AS updated_at
FROM csv_records
WHERE source_name = 'customers' AND reason IS NULL
