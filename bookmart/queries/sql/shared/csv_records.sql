WITH layouts (source_name, names) AS (VALUES
    ('customers', ['customer_id', 'full_name', 'email', 'phone', 'city', 'created_at',
                   'updated_at']),
    ('workers', ['worker_id', 'worker_name', 'worker_type', 'city', 'is_active', 'created_at',
                 'updated_at']),
    ('bookings', ['booking_id', 'customer_id', 'worker_id', 'city', 'channel', 'status', 'price',
                  'requested_at', 'assigned_at', 'completed_at', 'canceled_at', 'updated_at'])
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: nullif(nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''), 'NA')
    ) AS fields
    FROM (SELECT 'customers' AS source_name, * FROM customers_csv
          UNION ALL SELECT 'workers', * FROM workers_csv
          UNION ALL SELECT 'bookings', * FROM bookings_csv)
    WHERE line_no > 1 AND line_text <> ''
)
SELECT split.*,
       CASE WHEN len(fields) = len(names) THEN list_filter(names, lambda name, place:
           fields[place] IS NOT NULL AND NOT CASE
               WHEN name = 'is_active' THEN lower(fields[place]) IN ('true', 'false')
               WHEN name = 'price' THEN TRY_CAST(fields[place] AS DECIMAL(10, 2)) IS NOT NULL
                   AND regexp_full_match(fields[place], '[+-]?(\d+\.?\d*|\.\d+)')
               WHEN suffix(name, '_at') THEN TRY_CAST(fields[place] AS TIMESTAMP) IS NOT NULL
                   AND regexp_full_match(
                       fields[place], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
               ELSE true
           END)[1]
       END AS bad_column,
       CASE WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
       END AS reason
FROM split JOIN layouts USING (source_name)
