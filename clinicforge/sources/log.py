"""Log-structured tables: a base table plus per-batch appended rows and deleted keys.

A micro-batch writes only what it adds (below ``append/batch=<n>``) and the keys
it removes (below ``delete/batch=<n>``), never rewriting the table. Each attempt has a
folder of its own, and only finished ones are read. The state
before batch ``n`` is the base plus appends of earlier batches, minus keys
deleted by earlier batches, so replaying batch ``n`` after a failure reads
the same input and skips folders it already completed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinicforge.sources.tables import finished_attempts


class LogTable:
    def __init__(self, spark: SparkSession, root: str, name: str, base: DataFrame, key: str = "id",
                 partition_by: str | None = None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.base = base
        self.key = key
        self.partition_by = partition_by

    def _complete(self, kind: str, before_batch: int | None = None) -> dict[int, str]:
        """The folder of each finished batch; what failed attempts have left behind is not looked at."""
        found = {int(name.removeprefix("batch=")): folder
                 for name, folder in finished_attempts(self.spark, f"{self.path}/{kind}/batch=*").items()}
        return {batch: folder for batch, folder in found.items() if before_batch is None or batch < before_batch}

    def done(self, batch: int, kind: str = "append") -> bool:
        return batch in self._complete(kind)

    def last_batch(self) -> int | None:
        return max(self._complete("append"), default=None)

    def _log(self, kind: str, before_batch: int | None = None) -> DataFrame | None:
        folders = self._complete(kind, before_batch)
        if not folders:
            return None
        reader = self.spark.read.option("basePath", f"{self.path}/{kind}")
        if kind == "append":
            reader = reader.schema(self._append_schema())
        return reader.parquet(*folders.values()).drop("try")

    def _append_schema(self) -> T.StructType:
        """Data columns, then the partition columns in folder order (batch, attempt, then the optional one)."""
        fields = [f for f in self.base.schema.fields if f.name != self.partition_by]
        part = [f for f in self.base.schema.fields if f.name == self.partition_by]
        return T.StructType(fields + [T.StructField("batch", T.LongType()), T.StructField("try", T.StringType())] + part)

    def entries(self) -> DataFrame | None:
        """All appended rows with the ``batch`` that wrote them (None before the first append)."""
        return self._log("append")

    def state(self, before_batch: int | None = None) -> DataFrame:
        """Rows as of the start of ``before_batch`` (all batches when None)."""
        rows = self.base
        appended = self._log("append", before_batch)
        if appended is not None:
            rows = rows.unionByName(appended.drop("batch").select(*self.base.columns))
        deleted = self._log("delete", before_batch)
        if deleted is not None:
            rows = rows.join(deleted.select(self.key).distinct(), self.key, "left_anti")
        return rows

    def append(self, batch: int, rows: DataFrame) -> None:
        if not self.done(batch):
            out = rows.select(*self.base.columns)
            if self.partition_by:
                # One writer per partition value keeps the file count to one per folder.
                out = out.repartition(self.partition_by)
            writer = out.write
            if self.partition_by:
                writer = writer.partitionBy(self.partition_by)
            writer.parquet(self._attempt("append", batch))

    def delete(self, batch: int, keys: DataFrame) -> None:
        if not self.done(batch, "delete"):
            keys.select(self.key).write.parquet(self._attempt("delete", batch))

    def _attempt(self, kind: str, batch: int) -> str:
        return f"{self.path}/{kind}/batch={batch}/try={uuid.uuid4().hex[:12]}"
