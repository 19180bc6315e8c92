"""Batch jobs. Each takes a Spark session and the directory of shop tables, and returns its result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. If a job can be expressed in plain SQL, its reference query (DuckDB
dialect) is at the end of the job's module, and the tests validate the job against it.
"""
