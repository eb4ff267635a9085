"""Runnable jobs: each takes ``(spark, root)``, reads the base tables under ``root``
and returns the job's result as a DataFrame (lazily, unless the job must write).

Parameters a job needs beyond the tables have defaults that match the
service's usual call; call the operators directly for other values.
"""
