SELECT worker_id, worker_name, worker_type, city, is_active, valid_from
FROM worker_versions
WHERE valid_to IS NULL
