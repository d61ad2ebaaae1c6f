"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

A query that wraps a job runs it with a new output directory under ``spark.checkpoint.dir`` and returns
the job's output. Call the job directly to choose the output directory and settings.
"""
