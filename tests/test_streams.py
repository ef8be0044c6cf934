"""Streams and incremental merges: results after splits, restarts and replays equal the batch result."""

from pyspark.sql import functions as F

from clinicforge.operators import access
from clinicforge.plans import streams as stream_plans
from clinicforge.schemas import TABLE_SCHEMAS
from clinicforge.sources.tables import TableStore, read_table
from clinicforge.streaming import intake as intake_stream
from clinicforge.streaming import revenue, rollup, sessions
from tests import sequential_models as model
from tests.helpers import duck, rows_of
from tests.test_linked import TABLES as linked_tables


def _split(df, column, cuts, folder):
    """Write ``df`` as one Parquet file per range of ``column`` and return the file folders in order."""
    bounds = [None, *cuts, None]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= lo)
        if hi is not None:
            part = part.where(F.col(column) < hi)
        path = f"{folder}/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(spark, paths, source):
    """Expose the next split files to the stream's source folder (copies, keeping each file's name)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for i, p in enumerate(paths):
        src = jvm.org.apache.hadoop.fs.Path(p)
        fs = src.getFileSystem(conf)
        for status in fs.listStatus(src):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                jvm.org.apache.hadoop.fs.FileUtil.copy(fs, status.getPath(), fs,
                                                        jvm.org.apache.hadoop.fs.Path(f"{source}/{i}-{name}"),
                                                        False, conf)


def test_live_revenue_survives_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "service_orders")
    parts = _split(lines, "id", [200000, 400000], f"{scratch}/split")
    source = f"{scratch}/source"
    _move_in(spark, parts[:2], source)
    revenue.live_daily_revenue(spark, source, f"{scratch}/store", f"{scratch}/cp", max_files=1)
    _move_in(spark, parts[2:], source)
    out = revenue.live_daily_revenue(spark, source, f"{scratch}/store", f"{scratch}/cp", max_files=1)
    again = revenue.live_daily_revenue(spark, source, f"{scratch}/store", f"{scratch}/cp", max_files=1)
    want = (lines.groupBy("branch", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    assert again.count() == out.count()


def test_session_stream_matches_batch(spark, sf001, scratch):
    activity = read_table(spark, sf001, "activity")
    # Late and repeated rows: the second file repeats a slice of the first and
    # the third holds the earliest rows, arriving last.
    first = activity.where(F.hour("at") >= 12)
    repeat = activity.where(F.hour("at").between(12, 14))
    late = activity.where(F.hour("at") < 12)
    source = f"{scratch}/source"
    for i, part in enumerate([first, repeat, late]):
        part.coalesce(1).write.parquet(f"{scratch}/split/part{i}")
    _move_in(spark, [f"{scratch}/split/part0", f"{scratch}/split/part1"], source)
    sessions.stream_session_lifetimes(spark, source, f"{scratch}/store", f"{scratch}/cp", max_files=1)
    _move_in(spark, [f"{scratch}/split/part2"], source)
    out = sessions.stream_session_lifetimes(spark, source, f"{scratch}/store", f"{scratch}/cp", max_files=1)
    want = access.session_lifetimes(activity)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_intake_stream_restart_equals_one_batch(spark, sf001, scratch):
    requests = read_table(spark, sf001, "requests")
    top = requests.agg(F.max("request_id")).collect()[0][0]
    parts = _split(requests, "request_id", [top // 3, 2 * top // 3], f"{scratch}/split")
    source = f"{scratch}/source"
    base = {n: read_table(spark, sf001, n, missing_ok=(n == "audit_log")) for n in intake_stream.TABLES}
    _move_in(spark, parts[:1], source)
    intake_stream.stream_intake(spark, source, base, f"{scratch}/store", f"{scratch}/cp", max_files=1)
    _move_in(spark, parts[1:], source)
    out = intake_stream.stream_intake(spark, source, base, f"{scratch}/store", f"{scratch}/cp", max_files=1)
    con = duck(sf001)
    want, _ = model.apply_log(rows_of(con, "SELECT * FROM requests"), {n: rows_of(con, f"SELECT * FROM {n}") for n in linked_tables})
    assert {r.request_id: (r.entity, r.accepted, r.reason) for r in out.collect()} == want
    patients = intake_stream.current_table(spark, f"{scratch}/store", "patients", base["patients"])
    assert patients.groupBy("id").count().where("count > 1").count() == 0


def test_rollup_any_split_any_order(spark, sf001, scratch):
    lines = read_table(spark, sf001, "service_orders")
    store = TableStore(spark, f"{scratch}/rollup")
    split = F.pmod(F.xxhash64("id"), F.lit(3))
    for part in [2, 0, 1]:
        assert rollup.merge_service_batch(spark, store, lines.where(split == part), f"p{part}")
    assert not rollup.merge_service_batch(spark, store, lines.where(split == 0), "p0")
    out = rollup.current_rollup(spark, store)
    want = (lines.groupBy("anketa_number")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"),
                 F.max(F.to_date("created_at")).alias("last_service")))
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    assert stream_plans.refresh_service_rollup(spark, sf001).count() == want.count()


def test_schema_is_declared():
    assert TABLE_SCHEMAS["requests"]["body"].dataType.typeName() == "string"


def test_commit_twice_changes_nothing(spark, sf001, scratch):
    requests = read_table(spark, sf001, "requests")
    base = {n: read_table(spark, sf001, n, missing_ok=(n == "audit_log")) for n in intake_stream.TABLES}
    first = intake_stream.commit_requests(spark, requests, base, f"{scratch}/store").count()
    patients = intake_stream.current_table(spark, f"{scratch}/store", "patients", base["patients"]).count()
    audit = intake_stream.current_table(spark, f"{scratch}/store", "audit_log", base["audit_log"]).count()
    again = intake_stream.commit_requests(spark, requests, base, f"{scratch}/store").count()
    assert again == first
    assert intake_stream.current_table(spark, f"{scratch}/store", "patients", base["patients"]).count() == patients
    assert intake_stream.current_table(spark, f"{scratch}/store", "audit_log", base["audit_log"]).count() == audit
    assert patients >= base["patients"].count() and audit > 0


def test_stream_source_path_for_files_and_folders(spark, sf001, scratch):
    from clinicforge.sources.tables import stream_source_path
    assert stream_source_path(spark, sf001, "activity").endswith("activity.parque[t]")
    read_table(spark, sf001, "activity").write.parquet(f"{scratch}/activity.parquet")
    assert stream_source_path(spark, scratch, "activity") == f"{scratch}/activity.parquet"
