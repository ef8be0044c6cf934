"""Typed scans of the register's tables and versioned table writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clinicforge.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def finished_attempts(spark: SparkSession, pattern: str) -> dict[str, str]:
    """By folder name, one finished write (``try=...``) for each folder that matches the pattern and has any."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/try=*/_SUCCESS")
    found: dict[str, str] = {}
    for status in marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []:
        folder = status.getPath().getParent()
        name = folder.getParent().getName()
        found[name] = min(found.get(name, folder.toString()), folder.toString())
    return found


def stream_source_path(spark: SparkSession, root: str, name: str) -> str:
    """Path for a file stream over a table: its folder, or a one-file glob for a single Parquet file."""
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    With ``missing_ok`` an absent table reads as empty, which is how the
    register treats tables an install never created (such as ``audit_log``).
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(root, name)
    if missing_ok and not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class TableStore:
    """Versioned Parquet tables below one folder.

    Each write creates a new folder ``<root>/<table>/v=<n>-<tag>`` and never
    touches an earlier one, so a failed or repeated job cannot damage what it
    read. The newest complete version (one with a ``_SUCCESS`` marker) is
    current; a folder left behind by a failed attempt is ignored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self, table: str) -> list[tuple[int, bool, str]]:
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if name.startswith("v="):
                number = int(name[2:].split("-", 1)[0])
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                out.append((number, done, status.getPath().toString()))
        return sorted(out)

    def current_version(self, table: str) -> int | None:
        done = [n for n, ok, _ in self._folders(table) if ok]
        return done[-1] if done else None

    def path(self, table: str) -> str | None:
        done = [(n, p) for n, ok, p in self._folders(table) if ok]
        return done[-1][1] if done else None

    def read_version(self, table: str, version: int) -> DataFrame:
        """A given complete version; an empty table with the declared schema when there is none."""
        done = [p for n, ok, p in self._folders(table) if ok and n == version]
        schema = TABLE_SCHEMAS.get(table)
        if not done:
            if schema is None:
                raise KeyError(f"no version {version} of {table} in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(done[0])

    def read_version_or(self, table: str, version: int, default: DataFrame) -> DataFrame:
        """A given complete version, or ``default`` when it does not exist."""
        done = [p for n, ok, p in self._folders(table) if ok and n == version]
        if not done:
            return default
        return self.spark.read.parquet(done[0])

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        schema = TABLE_SCHEMAS.get(table)
        if path is None:
            if schema is None:
                raise KeyError(f"no version of {table} in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, table: str, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version and return its number.

        With an explicit ``version`` that is already complete nothing is
        written, so replaying the same step is harmless.
        """
        folders = self._folders(table)
        if version is None:
            version = max((n for n, _, _ in folders), default=-1) + 1
        elif any(n == version and ok for n, ok, _ in folders):
            return version
        tag = uuid.uuid4().hex[:8]
        df.write.mode("errorifexists").parquet(f"{self.root}/{table}/v={version}-{tag}")
        return version


def new_version(spark: SparkSession, table: str, df: DataFrame, store_root: str) -> DataFrame:
    """Write the next version of a table and return it as written."""
    store = TableStore(spark, store_root)
    store.write(table, df)
    return store.read(table)
