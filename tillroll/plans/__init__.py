"""End-to-end jobs: each reads the stored tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
shop's tables as ``<name>.parquet``, and returns a DataFrame. Jobs that
store tables write them under the session's checkpoint folder, a fresh
sub-folder per run, and return what they stored.
"""
