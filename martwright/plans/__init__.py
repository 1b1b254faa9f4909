"""Batch jobs, with one package per subject area.

In each package, the topic modules define DataFrame transformations. ``jobs`` holds the entry points,
which take ``(spark, data_dir, ...)``, read the declared inputs and publish any persistent outputs.
``duckdb_sql`` provides equivalent reference queries in plain SQL for the tests to compare against.
"""
