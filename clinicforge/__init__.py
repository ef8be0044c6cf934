"""clinicforge: whole-table Spark jobs for a multi-branch clinic register.

The library validates and numbers incoming records, resolves booking conflicts,
builds patient histories, availability grids and dashboards, and keeps the
register's tables (imports, exports, upserts, audit) as versioned Parquet.
Every job is a function from DataFrames to DataFrames; ``clinicforge.plans``
wires them to tables stored as ``<root>/<table>.parquet``.
"""

__version__ = "0.1.0"
