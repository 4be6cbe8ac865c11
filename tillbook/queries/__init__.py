"""Query entry points: each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` holds the source tables as ``<table>.parquet``. Entry points that write output also take an ``out``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in plain SQL, a ``<NAME>_SQL`` constant next to the function provides a DuckDB
reference query, written for clarity rather than scale. The tests compare each function with its reference query.
"""
