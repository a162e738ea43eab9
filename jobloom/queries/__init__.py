"""Entry points for all jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` is read-only and contains one ``<table>.parquet`` per captured table. Jobs that write
output get a new workspace in the cluster's shared directory. Where SQL can express a query, it is
followed by an equivalent DuckDB statement that the tests use to verify its result.
"""
