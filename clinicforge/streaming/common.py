"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinicforge.schemas import TABLE_SCHEMAS


def file_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query: StreamingQuery = (stream.writeStream.queryName(name).foreachBatch(handler)
                             .option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True).start())
    query.awaitTermination()
