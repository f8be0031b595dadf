WITH stored (source_name, updated_at) AS (
    SELECT 'customers', updated_at FROM raw_customers
    UNION ALL SELECT 'workers', updated_at FROM raw_workers
    UNION ALL SELECT 'bookings', updated_at FROM raw_bookings
    UNION ALL SELECT 'weather', updated_at FROM raw_weather
),
marks AS (
    SELECT source_name, max(last_updated_at) AS mark
    FROM (FROM ingestion_watermarks
          UNION ALL SELECT unnest(['customers', 'workers', 'bookings', 'weather']), NULL)
    WHERE source_name IS NOT NULL
    GROUP BY ALL
)
SELECT source_name, mark AS previous_updated_at, greatest(mark, max(updated_at)) AS last_updated_at,
       count(updated_at) FILTER (mark IS NULL OR updated_at > mark) AS rows_beyond
FROM marks LEFT JOIN stored USING (source_name)
GROUP BY source_name, mark
