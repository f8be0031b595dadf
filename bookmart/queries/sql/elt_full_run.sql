SELECT * FROM loaded_metrics
