"""Continuous intake of write requests from the request stream.

Each micro-batch takes every request id not judged before (its earliest delivery in the batch) and
judges it against the tables as all earlier requests left them, those of the same batch included. Rows
added and removed, audit entries and outcomes are recorded as log entries, outcomes last, so the cuts
between batches change nothing and a batch replayed after a failure goes on where it stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.operators import linked
from clinicforge.operators.intake import WRITE_ENTITIES, settle
from clinicforge.operators.requests import parse_requests
from clinicforge.sources.log import LogTable
from clinicforge.streaming.common import file_stream, run_available

TABLES = ["patients", "appointments", "holters", "service_orders", "doctor_notes", "users", "sessions",
          "audit_log"]
#: Log entries that one micro-batch may have, one for each slice of its requests.
STEPS = 1 << 20


class IntakeStore:
    """The register's tables as logs below one folder, with the outcome of every judged request."""

    def __init__(self, spark: SparkSession, base: dict[str, DataFrame], store_root: str):
        self.spark = spark
        self.logs = {n: LogTable(spark, store_root, n, base[n], key=_key(n)) for n in TABLES}
        self.changed = _change_log(spark, store_root)
        self.outcomes = LogTable(spark, store_root, "intake_outcomes", spark.createDataFrame(
            [], "request_id long, entity string, accepted boolean, reason string"), key="request_id")

    def table(self, name: str, before_step: int | None = None) -> DataFrame:
        return _state(self.logs[name], self.changed, name, before_step)

    def next_batch(self) -> int:
        last = self.outcomes.last_batch()
        return 0 if last is None else last // STEPS + 1

    def _highest(self, step: int) -> dict[str, int]:
        """The highest id that each table ever held; removed rows are still in its log."""
        found = reduce(DataFrame.union, [self.logs[n].state(step).agg(F.lit(n).alias("name"), F.coalesce(F.max("id"), F.lit(0)).alias("id"))
                                         for n in TABLES if n != "sessions"])
        return {r.name: r.id for r in found.collect()}

    def apply(self, requests: DataFrame, batch_id: int) -> None:
        """Judge the requests not judged before, slice by slice, and record what they change."""
        judged_before = self.outcomes.state(batch_id * STEPS).select("request_id")
        fresh = settle(parse_requests(requests).where(F.col("entity").isin(*WRITE_ENTITIES)).join(judged_before, "request_id", "left_anti"))
        slices = linked.log_slices(fresh)
        for step, (low, high) in enumerate(slices, batch_id * STEPS):
            if not self.outcomes.done(step):
                self._apply_slice(fresh.where(F.col("request_id").between(low, high)) if len(slices) > 1 else fresh, step)

    def _apply_slice(self, requests: DataFrame, step: int) -> None:
        highest = self._highest(step)
        settled = linked.settle_log(requests, {n: self.table(n, step) for n in TABLES}, highest)
        accepted = {r.table_name for r in settled.requests.where("reason IS NULL AND entity <> 'delete'").select("table_name").distinct().collect()}
        for name, rows in linked.new_rows(settled).items():
            if name in accepted:
                self.logs[name].append(step, rows)
        changes = linked.changes(settled)
        users = changes.where("table_name = 'users' AND change = 'removed'").select(F.col("id").alias("user_id"), "request_id")
        tokens = self.table("sessions", step).join(users, "user_id").select(F.lit("sessions"), "token", F.lit("removed"), "request_id")
        self.changed.append(step, changes.withColumn("id", F.col("id").cast("string")).union(tokens).toDF(*self.changed.base.columns))
        self.logs["audit_log"].append(step, linked.audit_entries(settled, highest["audit_log"]))
        self.outcomes.append(step, linked.outcomes(settled))


def stream_intake(spark: SparkSession, source: str, base: dict[str, DataFrame], store_root: str,
                  checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Run the request stream over everything available; return the outcome of every request judged."""
    store = IntakeStore(spark, base, store_root)
    run_available(file_stream(spark, source, "requests", max_files), lambda df, i: store.apply(df, i),
                  checkpoint, "stream_intake")
    return store.outcomes.state()


def commit_requests(spark: SparkSession, requests: DataFrame, base: dict[str, DataFrame],
                    store_root: str) -> DataFrame:
    """Judge a batch of requests outside a stream and record it as the store's next batch.

    Requests judged before are skipped, so committing the same batch again
    changes nothing. Returns the outcomes recorded so far.
    """
    store = IntakeStore(spark, base, store_root)
    store.apply(requests, store.next_batch())
    return store.outcomes.state()


def row_changes(spark: SparkSession, store_root: str) -> DataFrame:
    """(table_name, id, change, request_id) of every row that the requests of a store added or removed, without sessions."""
    return _change_log(spark, store_root).state().where("table_name <> 'sessions'").select(
        "table_name", F.col("key").cast("long").alias("id"), "change", "request_id")


def _key(table: str) -> str:
    return "token" if table == "sessions" else "id"


def _change_log(spark: SparkSession, store_root: str) -> LogTable:
    """One log of added and removed keys for all tables, so a slice records them in one write."""
    return LogTable(spark, store_root, "changes", spark.createDataFrame([], "table_name string, key string, change string, request_id long"), key="key")


def _state(log: LogTable, changed: LogTable, name: str, before_step: int | None) -> DataFrame:
    rows = log.state(before_step)
    if changed.last_batch() is None:
        return rows
    gone = (changed.state(before_step).where((F.col("table_name") == name) & (F.col("change") == "removed"))
            .select(F.col("key").alias("_gone")).distinct())
    return rows.join(gone, rows[_key(name)].cast("string") == gone["_gone"], "left_anti")


def current_table(spark: SparkSession, store_root: str, name: str, base: DataFrame) -> DataFrame:
    """A table as the stream has left it: stored rows plus appends minus deletions."""
    log = LogTable(spark, store_root, name, base, key=_key(name))
    return _state(log, _change_log(spark, store_root), name, None)
