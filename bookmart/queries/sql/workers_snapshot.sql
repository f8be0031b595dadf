SELECT *, md5(worker_id || '|' || valid_from::VARCHAR) AS version_id FROM worker_versions
