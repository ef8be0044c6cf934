"""Start pages, doctor searches and patient cohorts for all accounts, doctors and periods at once."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicforge.config import BRANCHES, MANAGEMENT_ROLES
from clinicforge.functions.dates import service_day
from clinicforge.functions.text import empty_to_null, is_blank, strip
from clinicforge.operators.patients import care_pairs
from clinicforge.operators.requests import field, requests_of
from clinicforge.operators.search import literal_run, patients_with_runs, term_matches
from clinicforge.session import stored

_ALL = "*"


def _scopes(figures: DataFrame, keys: list[str]) -> DataFrame:
    """Sums per branch and over all branches, from sums per branch."""
    sums = [c for c in figures.columns if c not in ("branch", *keys)]
    return (figures.withColumn("scope", F.explode(F.array(F.concat(F.lit("="), "branch"), F.lit(_ALL)))).where("scope IS NOT NULL")
            .groupBy("scope", *keys).agg(*[F.sum(c).cast("long").alias(c) for c in sums]))


def _listed(rows: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Per scope, its few rows as one array in ``order``."""
    place = F.row_number().over(Window.partitionBy("scope").orderBy(*order))
    columns = [c for c in rows.columns if c != "scope"]
    item = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
    return (rows.select("scope", place.alias("_place"), item.alias("_item")).groupBy("scope")
            .agg(F.sort_array(F.collect_list(F.struct("_place", "_item"))).alias("_items"))
            .select("scope", F.transform("_items", lambda x: x["_item"]).alias(name)))


def _first_ids(rows: DataFrame, name: str, order: list[Column], limit: int) -> DataFrame:
    """Per scope, the ids of its first rows: the first of all branches are among the first of each."""
    place = Window.partitionBy("branch").orderBy(*order)
    few = rows.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= limit).drop("_n")
    scoped = few.withColumn("scope", F.explode(F.array(F.concat(F.lit("="), "branch"), F.lit(_ALL)))).where("scope IS NOT NULL")
    place = Window.partitionBy("scope").orderBy(*order)
    kept = scoped.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= limit)
    return _listed(kept.select("scope", F.struct("_n", "id").alias("_row")), name, [F.col("_row._n")]).withColumn(
        name, F.transform(name, lambda x: x["id"]))


def summary_panels(users: DataFrame, patients: DataFrame, appointments: DataFrame, services: DataFrame, holters: DataFrame,
                   as_of: dt.date, limit: int = 6) -> DataFrame:
    """The panels of every active account's start page, within what it may see.

    Each table is reduced once to a few rows per branch, which make up the lists of one branch and of all; accounts
    then only pick theirs.
    """
    lines = services.groupBy("branch", "kind").agg(F.sum("price").alias("total"))
    statuses = appointments.groupBy("branch", "status").agg(F.count(F.lit(1)).alias("count"))
    names = sorted(b for b, _ in BRANCHES)
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        patients.groupBy("branch").agg(F.count(F.lit(1)).alias("patients")), statuses.groupBy("branch").agg(F.sum("count").alias("appointments")),
        lines.groupBy("branch").agg(F.sum("total").alias("revenue"))]).where(F.col("branch").isin(names))
    counts = users.sparkSession.createDataFrame([(b,) for b in names], "branch string").join(
        counts.groupBy("branch").agg(*[F.sum(c).alias(c) for c in ("patients", "appointments", "revenue")]), "branch", "left").select(
        "branch", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("patients", "appointments", "revenue")])
    scorecard = counts.withColumn("scope", F.explode(F.array(F.concat(F.lit("="), "branch"), F.lit(_ALL))))
    loans = holters.where(F.col("return_at") >= F.lit(dt.datetime.combine(as_of, dt.time()))).select("branch", "id", "return_at")
    parts = [_listed(_scopes(lines, ["kind"]), "revenue", [F.col("kind")]),
             _listed(_scopes(statuses, ["status"]), "statuses", [F.desc("count"), F.col("status")]),
             _listed(scorecard, "branches", [F.col("branch")]),
             _first_ids(loans, "next_loans", [F.col("return_at"), F.col("id")], limit),
             _first_ids(appointments.select("branch", "id", "appointment_date", "appointment_time"), "latest_bookings",
                        [F.desc("appointment_date"), F.desc("appointment_time"), F.desc("id")], limit)]
    own = (F.col("role") == "staff") & ~is_blank(F.col("branch"))
    money = F.col("role").isin(MANAGEMENT_ROLES)
    viewers = users.where("active = 1").select(F.col("id").alias("user_id"), money.alias("money"),
                                               F.when(own, F.concat(F.lit("="), "branch")).otherwise(F.lit(_ALL)).alias("scope"))
    out = reduce(lambda a, b: a.join(b, "scope", "left"), parts, viewers)

    def or_empty(name: str, shown: Column | None = None) -> Column:
        empty = F.array().cast(out.schema[name].dataType)
        return F.coalesce(F.when(shown, F.col(name)) if shown is not None else F.col(name), empty).alias(name)

    branches = F.transform(or_empty("branches"), lambda b: b.withField("revenue", F.when(F.col("money"), b["revenue"]).otherwise(F.lit(0).cast("long"))))
    return out.select("user_id", or_empty("revenue", F.col("money")), or_empty("statuses"), branches.alias("branches"), or_empty("next_loans"), or_empty("latest_bookings"))


SUMMARY_PANELS_SQL = """
WITH v AS (SELECT id, role IN ('admin', 'manager') AS money,
                  CASE WHEN role = 'staff' AND trim(coalesce(branch, '')) <> '' THEN branch END AS b FROM users WHERE active = 1)
SELECT v.id AS user_id,
  coalesce((SELECT list({'kind': kind, 'total': t} ORDER BY kind) FROM (SELECT kind, CAST(sum(price) AS BIGINT) AS t FROM service_orders s
            WHERE v.money AND (v.b IS NULL OR s.branch = v.b) GROUP BY kind)), []) AS revenue,
  coalesce((SELECT list({'status': status, 'count': n} ORDER BY n DESC, status) FROM (SELECT status, count(*) AS n FROM appointments a
            WHERE v.b IS NULL OR a.branch = v.b GROUP BY status)), []) AS statuses,
  coalesce((SELECT list({'branch': x, 'patients': (SELECT count(*) FROM patients p WHERE p.branch = x),
                         'appointments': (SELECT count(*) FROM appointments a WHERE a.branch = x),
                         'revenue': CASE WHEN v.money THEN (SELECT CAST(coalesce(sum(price), 0) AS BIGINT) FROM service_orders s WHERE s.branch = x) ELSE 0 END} ORDER BY x)
            FROM (VALUES ('Northgate'), ('Terrace')) t(x) WHERE v.b IS NULL OR v.b = x), []) AS branches,
  coalesce((SELECT list(id ORDER BY return_at, id) FROM (SELECT id, return_at FROM holters h WHERE CAST(return_at AS DATE) >= DATE '2024-01-17'
            AND (v.b IS NULL OR h.branch = v.b) ORDER BY return_at, id LIMIT 6)), []) AS next_loans,
  coalesce((SELECT list(id ORDER BY appointment_date DESC, appointment_time DESC, id DESC) FROM (SELECT id, appointment_date, appointment_time FROM appointments a
            WHERE v.b IS NULL OR a.branch = v.b ORDER BY appointment_date DESC, appointment_time DESC, id DESC LIMIT 6)), []) AS latest_bookings
FROM v
"""

PANEL_FIELDS = ["anketa_number", "first_name", "last_name", "father_name", "phone", "passport"]


def search_doctor_panel(requests: DataFrame, users: DataFrame, patients: DataFrame, appointments: DataFrame, services: DataFrame,
                        limit: int = 100) -> DataFrame:
    """Every logged search by somebody acting for a doctor, over the patients that this doctor has seen.

    Patients are found by doctor and by the longest literal run of the term, so a search never meets other doctors'
    patients, nor more of its own than have that whole run. A blank term keeps all.
    """
    name = F.coalesce(empty_to_null(F.col("doctor_name")), F.when(F.col("role") == "doctor", F.col("username")))
    doctors = users.where((F.col("active") == 1) & F.col("role").isin("doctor", "manager")).select(F.col("id").alias("user_id"), name.alias("doctor"))
    asked = (requests_of(requests, "search").where("body_ok").select("request_id", "user_id", F.coalesce(strip(field("term")), F.lit("")).alias("term"))
             .join(doctors.where("doctor IS NOT NULL"), "user_id"))
    terms = stored(asked.select("doctor", "term").distinct().withColumn("run", literal_run(F.col("term"))), "terms")
    recency = F.coalesce("last_appointment", "last_service", "visit_date")
    panel = care_pairs(patients, appointments, services).select("doctor", "patient_id", recency.alias("seen"))
    panel = panel.join(terms.select("doctor").distinct(), "doctor", "left_semi")
    found = (patients_with_runs(patients, terms).join(panel, "patient_id").join(terms, ["doctor", "run"])
             .join(patients.select(F.col("id").alias("patient_id"), *PANEL_FIELDS), "patient_id")
             .where((F.col("term") == "") | term_matches(F.col("term"), PANEL_FIELDS)))
    place = Window.partitionBy("doctor", "term").orderBy(F.desc_nulls_last("seen"), F.desc("patient_id"))
    top = found.select("doctor", "term", "patient_id", F.row_number().over(place).alias("rank")).where(F.col("rank") <= limit)
    return asked.join(top, ["doctor", "term"]).select("request_id", "patient_id", F.col("rank").cast("int").alias("rank"))


def patient_mix(spark: SparkSession, patients: DataFrame, services: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """New and returning patients and their services for each month from ``first`` to ``last``, and for periods open on one side.

    All bounds are ends of months, so patients are first counted by the months of their dates, which gives a few hundred
    rows at most; each of them then goes to the periods that it lies in.
    """
    months = [dt.date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1)
              for k in range((last.year - first.year) * 12 + last.month - first.month + 1)]

    def month_of(day: Column) -> Column:
        """Number of the month within the span; -1 and one beyond the last for all dates before and after."""
        n = (F.year(day) - first.year) * 12 + F.month(day) - first.month
        return F.when(n.isNotNull(), F.greatest(F.lit(-1), F.least(F.lit(len(months)), n)))

    totals = services.groupBy("anketa_number").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"), F.max(service_day(F.col("created_at"))).alias("last_service"))
    dated = patients.select("anketa_number", "visit_date", F.to_date("created_at").alias("registered")).join(totals, "anketa_number", "left")
    dates = F.array(*[F.struct(F.lit(n).alias("date_type"), month_of(F.col(c)).alias("at"))
                      for n, c in (("visit", "visit_date"), ("registration", "registered"), ("service", "last_service"))])
    cells = (dated.select(month_of(F.col("registered")).alias("joined"), F.col("lines").isNotNull().alias("served"), "lines", "total", F.inline(dates))
             .where("at IS NOT NULL").groupBy("date_type", "at", "joined", "served")
             .agg(F.count(F.lit(1)).alias("patients"), F.sum("lines").alias("service_lines"), F.sum("total").alias("service_total")))
    spans = {"month": lambda n, m: n == m, "since": lambda n, m: n >= m, "until": lambda n, m: n <= m}
    periods = []
    for m, month in enumerate(months):
        for span, inside in spans.items():
            within = inside(F.col("at"), F.lit(m))
            before = F.lit(True) if span == "until" else F.col("joined") < m
            for kind, meets in (("all", within), ("new", within & inside(F.col("joined"), F.lit(m))), ("existing", within & F.col("served") & before)):
                periods.append(F.when(meets, F.struct(F.lit(month).alias("month"), F.lit(span).alias("span"), F.lit(kind).alias("patient_type"))))
    found = cells.select("*", F.explode(F.array(*periods)).alias("period")).where("period IS NOT NULL").groupBy("period.month", "period.span", "date_type", "period.patient_type").agg(
        *[F.sum(c).alias(c) for c in ("patients", "service_lines", "service_total")])
    grid = spark.createDataFrame([(m, s, d, k) for m in months for s in spans for d in ("visit", "registration", "service") for k in ("all", "new", "existing")],
                                 "month date, span string, date_type string, patient_type string")
    keys = grid.columns
    return grid.join(found, keys, "left").select(*keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("patients", "service_lines", "service_total")])


PATIENT_MIX_SQL = """
WITH m AS (SELECT CAST(x AS DATE) AS month, CAST(x + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
           FROM generate_series(DATE '2023-07-01', DATE '2024-03-01', INTERVAL 1 MONTH) t(x)),
b AS (SELECT month, s AS span, CASE WHEN s <> 'until' THEN month END AS lo, CASE WHEN s <> 'since' THEN month_end END AS hi
      FROM m, (VALUES ('month'), ('since'), ('until')) t(s)),
f AS (SELECT anketa_number, count(*) AS n, sum(price) AS total, max(CAST(created_at AS DATE)) AS last FROM service_orders GROUP BY 1),
p AS (SELECT CAST(p.created_at AS DATE) AS reg, f.n, f.total, p.visit_date AS visit, f.last FROM patients p LEFT JOIN f USING (anketa_number)),
d AS (SELECT 'visit' AS date_type, visit AS day, * FROM p UNION ALL SELECT 'registration', reg, * FROM p UNION ALL SELECT 'service', last, * FROM p),
g AS (SELECT * FROM b, (VALUES ('visit'), ('registration'), ('service')) t(date_type), (VALUES ('all'), ('new'), ('existing')) u(patient_type))
SELECT g.month, g.span, g.date_type, g.patient_type, count(d.day) AS patients,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS service_lines, CAST(coalesce(sum(d.total), 0) AS BIGINT) AS service_total
FROM g LEFT JOIN d ON d.date_type = g.date_type AND d.day >= coalesce(g.lo, d.day) AND d.day <= coalesce(g.hi, d.day)
 AND CASE g.patient_type WHEN 'all' THEN true WHEN 'new' THEN d.reg >= coalesce(g.lo, d.reg) AND d.reg <= coalesce(g.hi, d.reg)
     ELSE d.n > 0 AND (g.lo IS NULL OR d.reg < g.lo) END
GROUP BY ALL
"""

SEARCH_DOCTOR_PANEL_SQL = r"""
WITH q AS (SELECT request_id, arg_min({'u': user_id, 'b': body}, received_at) AS r FROM requests WHERE entity = 'search' GROUP BY 1),
w AS (SELECT request_id, CASE WHEN u.role = 'doctor' THEN coalesce(nullif(u.doctor_name, ''), u.username) ELSE nullif(u.doctor_name, '') END AS doctor,
             regexp_replace(coalesce(r.b->>'$.term', ''), '^\s+|\s+$', '', 'g') AS term
      FROM q JOIN users u ON u.id = r.u WHERE u.active = 1 AND u.role IN ('doctor', 'manager') AND json_valid(r.b)),
c AS (SELECT doctor, anketa_number, max(appointment_date) AS la, NULL AS ls FROM appointments GROUP BY 1, 2
      UNION ALL SELECT doctor, anketa_number, NULL, max(CAST(created_at AS DATE)) FROM service_orders GROUP BY 1, 2),
s AS (SELECT doctor, anketa_number, max(la) AS la, max(ls) AS ls FROM c WHERE anketa_number <> '' GROUP BY 1, 2),
k AS (SELECT w.request_id, p.id, row_number() OVER (PARTITION BY w.request_id ORDER BY coalesce(la, ls, p.visit_date) DESC, p.id DESC) AS rank
      FROM w JOIN s ON s.doctor = w.doctor JOIN patients p ON p.anketa_number = s.anketa_number
      WHERE w.term = '' OR translate(concat_ws(chr(1), p.anketa_number, p.first_name, p.last_name, p.father_name, p.phone, p.passport),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE
            '%' || translate(w.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%')
SELECT request_id, id AS patient_id, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 100
"""
