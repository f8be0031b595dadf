"""Entry points for every job and report: `query(spark, data_dir)` returns the result.

`data_dir` holds the input tables as `<name>.parquet` and is never modified. A query that writes
tables uses its own temporary warehouse in the cluster's checkpoint directory, which is removed when
the application ends. To persist tables, call the jobs with a `Warehouse` or use the CLI.
"""
