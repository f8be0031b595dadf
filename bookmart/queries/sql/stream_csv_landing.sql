SELECT file_name, fields[1] AS booking_id, fields[2] AS customer_id, fields[3] AS worker_id,
       fields[4] AS city, fields[5] AS channel, fields[6] AS status,
       fields[7]::DECIMAL(10, 2) AS price, fields[8]::TIMESTAMP AS requested_at,
       fields[9]::TIMESTAMP AS assigned_at, fields[10]::TIMESTAMP AS completed_at,
       fields[11]::TIMESTAMP AS canceled_at, fields[12]::TIMESTAMP AS updated_at
FROM csv_records
WHERE source_name = 'bookings' AND reason IS NULL
