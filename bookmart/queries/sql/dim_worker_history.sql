SELECT worker_id, worker_name, worker_type, city, is_active, valid_from, valid_to,
       (valid_to IS NULL)::INTEGER AS is_current
FROM worker_versions
