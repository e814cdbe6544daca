"""Batch jobs that compute a result from the input tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take a `target` directory,
which defaults to a new one under `spark.checkpoint.dir`. `sql/` holds a plain SQL reference query for each exact result.
"""
