SELECT fields[1] AS booking_id, fields[2] AS customer_id, fields[3] AS worker_id,
       fields[4] AS city, fields[5] AS channel, fields[6] AS status,
       TRY_CAST(fields[7] AS DECIMAL(10, 2)) AS price,
       TRY_CAST(fields[8] AS TIMESTAMP) AS requested_at,
       TRY_CAST(fields[9] AS TIMESTAMP) AS assigned_at,
       TRY_CAST(fields[10] AS TIMESTAMP) AS completed_at,
       TRY_CAST(fields[11] AS TIMESTAMP) AS canceled_at,
       TRY_CAST(fields[12] AS TIMESTAMP) AS updated_at
FROM csv_records
WHERE source_name = 'bookings' AND reason IS NULL
