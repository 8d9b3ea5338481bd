"""The named jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the marketplace tables as ``<name>.parquet``.
"""
