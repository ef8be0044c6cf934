"""Settling a write log whose requests build on one another.

Every check sees the tables as earlier requests left them: a note may name a patient registered just
before, a deletion frees its slot, number or username, and an account may submit requests from its
creation to its removal. New rows take the next ids, and later requests name them by these.

Such a log has an order that nothing can break: one booking more shifts the ids of all after it. What
takes time is done at once for all requests: parsing, checking fields, looking up the stored rows that
they name, and building new rows. Only what is left, a few short values for each request, is folded in
order, with a state of just the rows, keys and accounts that the log names. Long logs are cut into
slices of bounded length (``log_slices``), each applied to the tables as the one before left them.
"""

from __future__ import annotations

from collections import defaultdict, namedtuple
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicforge.config import BRANCHES, DELETABLE_TABLES
from clinicforge.functions.sequence import assign_ids, request_chunk
from clinicforge.functions.text import is_blank, trailing_number
from clinicforge.operators import intake
from clinicforge.operators.requests import field, field_text, requests_of
from clinicforge.session import stored

#: Table, form, and who may submit a request at all, for each kind of request that adds rows.
KINDS = {"patient": ("patients", intake.patient_form, "admin"), "appointment": ("appointments", intake.booking_form, "admin"),
         "holter": ("holters", intake.loan_form, "admin"), "service_order": ("service_orders", intake.order_form, "admin"),
         "note": ("doctor_notes", intake.note_form, "doctor"), "user": ("users", intake.account_form, "admin")}
#: Why a request is refused whose keys are held already.
TAKEN = {"patient": "number_taken", "appointment": "conflict", "user": "username_taken"}
#: Requests that are folded together.
SLICE = 1 << 18
_FOLDED = "request_id long, reason string, first_id long, given string, username string, doctor_name string"
_ACCOUNT = "struct<role:string,branch:string,active:int,username:string,doctor_name:string>"


@dataclass
class Settled:
    """Every request with its ``reason`` (NULL: accepted), the first of its new ids, its record number and its author's
    names; and the requests of each kind with their fields."""
    requests: DataFrame
    forms: dict[str, DataFrame]


def _none(type_name: str = "string") -> Column:
    return F.lit(None).cast(type_name)


def _no_keys() -> Column:
    return F.array().cast("array<string>")


def _submitter(role: Column) -> dict[str, Column]:
    return {"u_role": role, "u_active": F.lit(1), "u_branch": _none(), "u_username": _none(), "u_doctor_name": _none()}


def _key(kind: str, *parts: Column) -> Column:
    return F.concat_ws("\x1f", F.lit(kind), *parts)


def number_key(number: str) -> str:
    return f"number\x1f{number}"


def _form(requests: DataFrame, entity: str) -> DataFrame:
    """Requests of one kind with their fields and the checks that don't depend on the tables.

    ``_any`` is what a stranger's request would fail first, ``late`` what that of somebody who may submit it would.
    """
    _, form, role = KINDS[entity]
    rows, reason = form(requests.where(F.col("entity") == entity).withColumns(_submitter(_none())))
    return rows.withColumn("_any", reason).withColumns(_submitter(F.lit(role))).withColumn("late", reason)


def _short(rows: DataFrame, entity: str) -> DataFrame:
    """What the fold needs of a form. ``early`` is the first check that fails before that of the submitter."""
    table = KINDS[entity][0]
    branch, number, wants, needs, n, account = _none(), _none(), _no_keys(), _none(), F.lit(1), _none(_ACCOUNT)
    if entity in ("patient", "appointment", "holter", "service_order"):
        branch = F.col("f_branch")
    if entity == "patient":
        number = F.when(~is_blank(F.col("f_anketa_number")), F.col("f_anketa_number"))
        wants = F.when(number.isNotNull(), F.array(_key("number", number))).otherwise(_no_keys())
    elif entity == "appointment":
        wants = F.transform("_doctors", lambda d: _key("slot", F.col("_day").cast("string"), F.col("_time"), d))
        n = F.size("_doctors")
    elif entity == "service_order":
        n = F.size("_lines")
    elif entity == "note":
        needs = _key("number", F.col("f_number"))
    elif entity == "user":
        wants = F.array(_key("name", F.col("f_username")))
        kept_branch, doctor_name = intake.account_links()
        account = F.struct(F.col("_role").alias("role"), kept_branch.alias("branch"), F.lit(1).alias("active"),
                           F.col("f_username").alias("username"), doctor_name.alias("doctor_name"))
    return rows.select("request_id", "user_id", "received_at", "entity", F.when(F.col("_any") != "forbidden", F.col("_any")).alias("early"), "late",
                       F.lit(table).alias("table_name"), branch.alias("branch"), number.alias("number"), wants.alias("wants"), needs.alias("needs"),
                       n.cast("long").alias("n"), account.alias("account"), _none("long").alias("target"))


def _deletions(requests: DataFrame) -> DataFrame:
    table = field_text("entity")
    early = intake.first_failure([("bad_json", ~F.col("body_ok")), ("unknown_table", ~F.col("_table").isin(DELETABLE_TABLES) | F.col("_table").isNull())])
    return (requests.where("entity = 'delete'").withColumn("_table", table)
            .select("request_id", "user_id", "received_at", "entity", early.alias("early"), _none().alias("late"), F.col("_table").alias("table_name"),
                    _none().alias("branch"), _none().alias("number"), _no_keys().alias("wants"), _none().alias("needs"),
                    F.lit(0).cast("long").alias("n"), _none(_ACCOUNT).alias("account"), field("entity_id", "bigint").alias("target")))


def _holders(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, branch, key, number) of every stored row that a request may delete, or whose key it may want."""
    keys = {"patients": _key("number", F.col("anketa_number")), "users": _key("name", F.col("username")),
            "appointments": _key("slot", F.col("appointment_date").cast("string"), F.col("appointment_time"), F.col("doctor"))}
    return reduce(DataFrame.union, [
        tables[t].select(F.lit(t).alias("table_name"), "id", "branch", keys.get(t, _none()).alias("key"),
                         (F.col("anketa_number") if t == "patients" else _none()).alias("number")) for t in DELETABLE_TABLES if t in tables])


def settle_log(requests: DataFrame, tables: dict[str, DataFrame], highest: dict[str, int]) -> Settled:
    """Judge the requests in order of their ids, each against the tables as the ones before it left them.

    ``requests`` are parsed and have one row for each id, ``SLICE`` or fewer; ``highest`` has the highest id
    that each table ever held, from which new rows are numbered. Tables that no request can touch may be missing,
    but for ``patients`` and ``users``.
    """
    forms = {e: _form(requests, e) for e in KINDS}
    log = stored(reduce(DataFrame.union, [_short(rows, e) for e, rows in forms.items()] + [_deletions(requests)]), "log")
    users = log.select(F.col("user_id").alias("id")).distinct()
    accounts = tables["users"].join(users, "id", "left_semi").select("id", F.struct("role", "branch", "active", "username", "doctor_name").cast(_ACCOUNT).alias("account"))

    # Of the stored rows only those that the log names by id or by key, and numbers in another branch's form.
    holders = _holders(tables)
    targets = log.where("target IS NOT NULL").select("table_name", F.col("target").alias("id")).distinct()
    named = holders.join(targets, ["table_name", "id"], "left_semi")
    notes = tables["doctor_notes"].select(F.col("created_by").alias("id")) if "doctor_notes" in tables else users.limit(0)
    authors = notes.join(targets.where("table_name = 'users'"), "id", "left_semi").distinct()
    keys = log.select(F.explode("wants").alias("key")).union(log.select("needs").where("needs IS NOT NULL")).distinct()
    strange = reduce(Column.__or__, [F.startswith("number", F.lit(f"{prefix}-")) & (F.col("branch") != branch) for branch, prefix in BRANCHES])
    held = (holders.where("key IS NOT NULL").join(keys, "key", "left_semi").union(holders.where(strange).join(keys, "key", "left_anti"))
            .groupBy("key").count())
    staying = tables["patients"].join(targets.where("table_name = 'patients'"), "id", "left_anti")
    highest_numbers = staying.groupBy("branch").agg(F.max(trailing_number(F.col("anketa_number"))).cast("string").alias("digits")).where("digits IS NOT NULL")

    def given(kind: str, rows: DataFrame, **columns: str) -> DataFrame:
        """Stored values in the columns of the log, before its first request."""
        return rows.select(F.lit(-1).cast("long").alias("request_id"), F.lit(kind).alias("entity"), *[F.col(old).alias(new) for new, old in columns.items()])

    digits = trailing_number(F.col("number")).cast("string")
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        log.drop("received_at").withColumn("digits", digits), given("+account", accounts, target="id", account="account"),
        given("+row", named.withColumn("digits", digits), table_name="table_name", target="id", branch="branch", needs="key", digits="digits"),
        given("+author", authors, target="id"), given("+held", held, needs="key", n="count"), given("+number", highest_numbers, branch="branch", digits="digits")])
    folded = events.groupBy().applyInArrow(lambda rows: fold_log(rows, highest), _FOLDED)
    return Settled(stored(log.select("request_id", "user_id", "received_at", "entity", "table_name", "target", "n").join(folded, "request_id"), "settled"), forms)


def fold_log(events: pa.Table, highest: dict[str, int]) -> pa.Table:
    """Judge the requests among ``events`` one after another, keeping what they change; stored values come first."""
    next_id = {table: n + 1 for table, n in highest.items()}
    accounts, rows, authors = {}, {}, set()  # rows: branch and keys of every row that can be deleted
    held, numbers, floor = defaultdict(int), defaultdict(list), defaultdict(int)
    found = []

    def keep(table, key, branch, keys, digits):
        rows[table, key] = branch, keys
        if digits is not None:
            heappush(numbers[branch], (-int(digits), key))

    def next_number(branch):
        """One more than the largest number of the rows that the branch has now."""
        own = numbers[branch]
        while own and ("patients", own[0][1]) not in rows:
            heappop(own)
        return f"{dict(BRANCHES)[branch]}-{max(floor[branch], -own[0][0] if own else 0) + 1:06d}"

    def refusal(r, by):
        """The first check of a deletion that fails."""
        admin, row = by is not None and by["active"] == 1 and by["role"] == "admin", rows.get((r.table_name, r.target))
        if r.table_name == "users" and not admin:
            return "forbidden"
        if r.table_name == "users" and r.target == r.user_id:
            return "self"
        if row is None:
            return "not_found"
        if not admin and row[0] != (by and by["branch"]):
            return "forbidden"
        return "authored_notes" if r.table_name == "users" and r.target in authors else None

    event = namedtuple("event", events.column_names)
    for r in map(event._make, zip(*[c.to_pylist() for c in events.sort_by("request_id").columns])):
        if r.entity == "+account":
            accounts[r.target] = r.account
        elif r.entity == "+row":
            keep(r.table_name, r.target, r.branch, [r.needs], r.digits)
        elif r.entity == "+author":
            authors.add(r.target)
        elif r.entity == "+held":
            held[r.needs] = r.n
        elif r.entity == "+number":
            floor[r.branch] = int(r.digits)
        if r.request_id < 0:
            continue
        by, reason, first, number, digits = accounts.get(r.user_id), r.early, None, r.number, r.digits
        if reason is None and r.entity == "delete":
            reason = refusal(r, by)
            if reason is None:
                for key in rows.pop((r.table_name, r.target))[1]:
                    held[key] -= 1
                if r.table_name == "users":
                    accounts.pop(r.target, None)
        elif reason is None:
            role = by["role"] if by is not None and by["active"] == 1 else None
            may = {"note": role == "doctor", "user": role == "admin"}.get(r.entity, role == "admin" or (role == "staff" and by["branch"] == r.branch))
            reason = r.late if may else "forbidden"
            wants = list(r.wants)
            if reason is None and r.entity == "patient" and number is None:
                number = next_number(r.branch)
                digits, wants = number.rsplit("-", 1)[1], [number_key(number)]
            if reason is None and any(held[key] > 0 for key in wants):
                reason = TAKEN[r.entity]
            if reason is None and r.needs is not None and held[r.needs] <= 0:
                reason = "unknown_patient"
            if reason is None:
                first = next_id[r.table_name]
                next_id[r.table_name] += r.n
                for place in range(r.n):
                    keys = wants[place:place + 1]
                    keep(r.table_name, first + place, r.account["branch"] if r.account is not None else r.branch, keys, digits)
                    for key in keys:
                        held[key] += 1
                if r.entity == "user":
                    accounts[first] = r.account
                if r.entity == "note":
                    authors.add(r.user_id)
        found.append((r.request_id, reason, first, number if reason is None else None, by and by["username"], by and by["doctor_name"]))
    types = [pa.int64() if c.endswith(" long") else pa.string() for c in _FOLDED.split(", ")]
    columns = zip(*found) if found else [()] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in _FOLDED.split(", ")])


def log_slices(requests: DataFrame) -> list[tuple[int, int]]:
    """Ranges of request ids, in order and both ends included, with ``SLICE`` requests or fewer in each."""
    part = F.shiftright("request_id", SLICE.bit_length() - 1)
    slices: list[list[int]] = []
    for r in requests.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("request_id").alias("low"), F.max("request_id").alias("high")).orderBy("part").collect():
        if slices and slices[-1][2] + r.n <= SLICE:
            slices[-1][1:] = r.high, slices[-1][2] + r.n
        else:
            slices.append([r.low, r.high, r.n])
    return [(low, high) for low, high, _ in slices]


def outcomes(settled: Settled) -> DataFrame:
    """(request_id, entity, accepted, reason) of every request."""
    return settled.requests.select("request_id", "entity", F.col("reason").isNull().alias("accepted"), "reason")


def _ids() -> Column:
    return F.sequence("first_id", F.col("first_id") + F.col("n") - 1)


def changes(settled: Settled) -> DataFrame:
    """(table_name, id, change, request_id) of every row added or removed."""
    accepted = settled.requests.where("reason IS NULL")
    return (accepted.where("entity <> 'delete'").select("table_name", F.explode(_ids()).alias("id"), F.lit("added").alias("change"), "request_id")
            .union(accepted.where("entity = 'delete'").select("table_name", "target", F.lit("removed"), "request_id")))


def new_rows(settled: Settled) -> dict[str, DataFrame]:
    """The rows that accepted requests add to each table."""
    accepted = settled.requests.where("reason IS NULL AND entity <> 'delete'").select(
        "request_id", "first_id", F.col("given").alias("_number"), F.col("username").alias("_by"), F.col("doctor_name").alias("_by_doctor"))
    build = {"patient": intake.patient_rows, "appointment": intake.booking_rows, "holter": intake.loan_rows,
             "service_order": intake.order_rows, "note": intake.note_rows, "user": intake.account_rows}
    found = {}
    for entity, (table, _, _) in KINDS.items():
        rows = settled.forms[entity].join(accepted, "request_id").withColumns({"u_username": F.col("_by"), "u_doctor_name": F.col("_by_doctor")})
        parts = {"appointment": ("_doctors", "doctor"), "service_order": ("_lines", "_line")}.get(entity)
        rows = rows.select("*", F.posexplode(parts[0]).alias("_place", parts[1])) if parts else rows.withColumn("_place", F.lit(0))
        found[table] = build[entity](rows.withColumn("id", F.col("first_id") + F.col("_place")))
    return found


def audit_entries(settled: Settled, highest: int) -> DataFrame:
    """One entry for each accepted request, numbered on from the highest one."""
    created = F.col("entity") != "delete"
    entries = settled.requests.where("reason IS NULL").select(
        "request_id", "user_id", F.when(created, F.lit("create")).otherwise(F.lit("delete")).alias("action"), F.col("table_name").alias("entity"),
        F.when(created, F.array_join(_ids().cast("array<string>"), ",")).otherwise(F.col("target").cast("string")).alias("entity_id"),
        F.col("received_at").alias("created_at"))
    return assign_ids(entries, [F.col("request_id")], request_chunk(F.col("request_id")), F.lit(highest)).drop("request_id")


def register_patients(requests: DataFrame, patients: DataFrame, users: DataFrame, audit_log: DataFrame | None = None) -> intake.IntakeResult:
    """Validate registrations, hand out record numbers where none is given, and append accepted rows.

    A blank number becomes one more than the largest trailing digits that the branch has by then. If another
    branch holds that number the registration is refused, and the next one meets the same number again.
    """
    reqs = intake.settle(requests_of(requests, "patient"))
    highest = {"patients": _highest(patients), "audit_log": 0 if audit_log is None else _highest(audit_log)}
    found, rows, entries = [], [], []
    for low, high in log_slices(reqs):
        part = reqs.where(F.col("request_id").between(low, high))
        settled = settle_log(part, {"patients": reduce(DataFrame.union, rows, patients), "users": users}, highest)
        found.append(settled.requests)
        rows.append(stored(new_rows(settled)["patients"], "patients"))
        entries.append(stored(audit_entries(settled, highest["audit_log"]), "audit"))
        highest = {"patients": max(highest["patients"], _highest(rows[-1])), "audit_log": max(highest["audit_log"], _highest(entries[-1]))}
    if not found:
        settled = settle_log(reqs, {"patients": patients, "users": users}, highest)
        found, rows, entries = [settled.requests], [new_rows(settled)["patients"]], [audit_entries(settled, 0)]
    judged = reduce(DataFrame.union, found).select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                                                   F.col("given").alias("anketa_number"), F.col("first_id").alias("id"))
    return intake.IntakeResult(judged, reduce(DataFrame.union, rows), reduce(DataFrame.union, entries))


def _highest(rows: DataFrame) -> int:
    return rows.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
