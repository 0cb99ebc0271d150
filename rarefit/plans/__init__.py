"""Predefined batch jobs for the health survey tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. A job module's companion ``<module>_sql``
holds the DuckDB reference queries that the tests compare its results against.
"""
