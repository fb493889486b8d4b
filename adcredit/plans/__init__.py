"""Runnable jobs.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``: it reads
the raw tables under ``tables_dir`` with their declared schemas, builds one
lazy plan and returns it (jobs whose purpose is to store or export a table
also write it and return the stored result).  Module-level ``*_SQL``
constants state the same result in plain SQL over views named after the raw
tables; the test-suite runs them on DuckDB as an independent check.
"""
