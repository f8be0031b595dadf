WITH stored (source, id, updated_at) AS (
    SELECT 'customers', customer_id, updated_at FROM raw_customers
    UNION ALL SELECT 'workers', worker_id, updated_at FROM raw_workers
    UNION ALL SELECT 'bookings', booking_id, updated_at FROM raw_bookings
),
records AS (FROM csv_records WHERE regexp_matches(line_text, '[^ \t]')),
offered AS (
    SELECT source_name AS source, fields[1] AS id, TRY_CAST(fields[-1] AS TIMESTAMP) AS updated_at
    FROM csv_records
    WHERE reason IS NULL
),
reports AS (
    SELECT name AS source_name,
           (SELECT count(*) FROM records WHERE source_name = name) AS records,
           (SELECT count(reason) FROM records WHERE source_name = name) AS rejected,
           (SELECT count(*) FROM offered ANTI JOIN stored USING (source, id) WHERE source = name)
               AS inserted,
           (SELECT count(*) FROM stored s
            SEMI JOIN offered o ON o.source = s.source AND o.id = s.id
                               AND o.updated_at >= s.updated_at
            WHERE source = name) AS updated,
           (SELECT count(*) FROM stored WHERE source = name) AS rows_before
    FROM (VALUES ('customers'), ('workers'), ('bookings')) sources (name)
)
SELECT *, rows_before + inserted AS rows_after FROM reports
