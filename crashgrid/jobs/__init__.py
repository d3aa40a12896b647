"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (``crash_reports``, ``violation_pages``, ``community_areas`` as
Parquet) and returns a DataFrame.  Tables the jobs write go under the
session's ``spark.checkpoint.dir``."""
