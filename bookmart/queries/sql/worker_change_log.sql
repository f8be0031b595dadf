SELECT * FROM (
    SELECT b.worker_id, b.valid_from AS changed_at,
           unnest(['worker_name', 'worker_type', 'city', 'is_active']) AS column_name,
           unnest([a.worker_name, a.worker_type, a.city, a.is_active::VARCHAR]) AS old_value,
           unnest([b.worker_name, b.worker_type, b.city, b.is_active::VARCHAR]) AS new_value
    FROM worker_versions a
    JOIN worker_versions b ON b.worker_id = a.worker_id AND b.valid_from = a.valid_to
)
WHERE old_value IS DISTINCT FROM new_value
