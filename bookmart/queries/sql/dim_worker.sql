SELECT * FROM current_workers
