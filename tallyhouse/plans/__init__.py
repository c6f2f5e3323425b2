"""Built-in jobs. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory of ``<table>.parquet`` inputs or a table store. It is never modified: jobs
write under ``output``, which defaults to a new directory in ``spark.checkpoint.dir``. A ``.sql``
file next to a job holds its DuckDB reference query, and the tests compare the two results.
"""
