SELECT * FROM loaded_workers
