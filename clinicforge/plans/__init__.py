"""Runnable jobs: each reads the register from ``<root>/<table>.parquet`` and returns a DataFrame.

The functions take ``(spark, root)`` and fix the reporting parameters the
register uses by default (reporting day 2024-01-17, calendar week of
2024-01-15); the operators they call take every parameter explicitly.
"""
