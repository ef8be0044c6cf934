"""Plain one-request-at-a-time models of the order-dependent intake rules, used as test references."""

from __future__ import annotations

import datetime as dt
import json
import re

BRANCH_PREFIX = {"Terrace": "T", "Northgate": "N"}
HOURS = {("Terrace", d): (480, 1200) for d in range(5)}
HOURS.update({("Terrace", 5): (600, 1080), ("Terrace", 6): (600, 1080)})
HOURS.update({("Northgate", d): (480, 1200) for d in range(5)})
HOURS[("Northgate", 5)] = (540, 1080)
WS = re.compile(r"^\s+|\s+$")


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"))
    return WS.sub("", str(value))


def _blank(value) -> bool:
    return value is None or _text(value) == ""


def _date(value):
    s = _text(value)
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _minute(value):
    s = _text(value)
    if s is None or not re.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}", s):
        return None
    h, m = (int(x) for x in s.split(":"))
    return h * 60 + m if h <= 23 and m <= 59 else None


def _phone_ok(value, digits="[0-9]+") -> bool:
    if value is None or _text(value) == "":
        return True
    compact = str(value).replace(" ", "").lstrip("+")
    return bool(re.fullmatch(digits, compact))


def _body(text):
    try:
        body = json.loads(text)
    except (ValueError, TypeError):
        return None
    return body if isinstance(body, dict) else None


def _first_deliveries(requests, entity):
    first = {}
    for r in requests:
        if r["entity"] != entity:
            continue
        key = r["request_id"]
        if key not in first or r["received_at"] < first[key]["received_at"]:
            first[key] = r
    return [first[k] for k in sorted(first)]


def _may_write(user, branch) -> bool:
    if user is None or user["active"] != 1:
        return False
    return user["role"] == "admin" or (user["role"] == "staff" and user["branch"] == branch)


def _trailing(number):
    m = re.search(r"([0-9]+)$", WS.sub("", number or ""))
    return int(m.group(1)) if m else None


def register_patients(requests, patients, users):
    """{request_id: (accepted, reason, number)} judged one request at a time."""
    users_by_id = {u["id"]: u for u in users}
    numbers = {p["anketa_number"] for p in patients}
    branch_numbers = {}
    for p in patients:
        branch_numbers.setdefault(p["branch"], []).append(p["anketa_number"])
    out = {}
    for r in _first_deliveries(requests, "patient"):
        body = _body(r["body"])
        reason = None
        if body is None:
            reason = "bad_json"
        else:
            branch = _text(body.get("branch"))
            if branch not in BRANCH_PREFIX:
                reason = "unknown_branch"
            elif not _may_write(users_by_id.get(r["user_id"]), branch):
                reason = "forbidden"
            elif any(_blank(body.get(k)) for k in ["visit_date", "first_name", "last_name"]):
                reason = "missing_field"
            elif _date(body.get("visit_date")) is None:
                reason = "bad_date"
            elif not _blank(body.get("birth_date")) and _date(body.get("birth_date")) is None:
                reason = "bad_birth_date"
            elif not _phone_ok(body.get("phone")):
                reason = "bad_phone"
        if reason:
            out[r["request_id"]] = (False, reason, None)
            continue
        number = _text(body.get("anketa_number"))
        if not number:
            digits = [d for d in (_trailing(n) for n in branch_numbers.get(branch, [])) if d is not None]
            number = f"{BRANCH_PREFIX[branch]}-{(max(digits, default=0) + 1):06d}"
        if number in numbers:
            out[r["request_id"]] = (False, "number_taken", None)
            continue
        numbers.add(number)
        branch_numbers.setdefault(branch, []).append(number)
        out[r["request_id"]] = (True, None, number)
    return out


def book_appointments(requests, appointments, users):
    """{request_id: (accepted, reason, sorted doctors accepted)} judged one request at a time."""
    users_by_id = {u["id"]: u for u in users}
    taken = {(a["appointment_date"], a["appointment_time"], a["doctor"]) for a in appointments}
    out = {}
    for r in _first_deliveries(requests, "appointment"):
        body = _body(r["body"])
        reason = None
        doctors = []
        if body is None:
            reason = "bad_json"
        else:
            listed = body.get("doctors")
            raw = listed if isinstance(listed, list) and listed else [body.get("doctor")]
            for d in raw:
                d = _text(d)
                if d and d not in doctors:
                    doctors.append(d)
            day, minute = _date(body.get("appointment_date")), _minute(body.get("appointment_time"))
            branch = _text(body.get("branch"))
            if day is None:
                reason = "bad_date"
            elif minute is None:
                reason = "bad_time"
            elif not _phone_ok(body.get("phone"), "[0-9]*"):
                reason = "bad_phone"
            elif not branch or not doctors:
                reason = "missing_field"
            elif not _may_write(users_by_id.get(r["user_id"]), branch):
                reason = "forbidden"
            else:
                hours = HOURS.get((branch, day.weekday()))
                if hours is None or not hours[0] <= minute < hours[1]:
                    reason = "closed"
                else:
                    time = f"{minute // 60:02d}:{minute % 60:02d}"
                    if any((day, time, d) in taken for d in doctors):
                        reason = "conflict"
                    else:
                        taken.update((day, time, d) for d in doctors)
        out[r["request_id"]] = (reason is None, reason, doctors if reason is None else [])
    return out


def _json_int(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def issue_holters(requests, users):
    users_by_id = {u["id"]: u for u in users}
    out = {}
    for r in _first_deliveries(requests, "holter"):
        body = _body(r["body"])
        reason, due = None, None
        if body is None:
            reason = "bad_json"
        else:
            branch = _text(body.get("branch"))
            day, minute = _date(body.get("provided_date")), _minute(body.get("provided_time"))
            raw = body.get("duration_hours")
            if raw is None:
                duration, integer = 24, True
            elif _json_int(raw):
                duration, integer = raw, True
            elif isinstance(raw, str) and re.fullmatch(r"[0-9]+", _text(raw)):
                duration, integer = int(_text(raw)), True
            else:
                duration, integer = None, False
            if branch not in BRANCH_PREFIX:
                reason = "unknown_branch"
            elif not _may_write(users_by_id.get(r["user_id"]), branch):
                reason = "forbidden"
            elif day is None:
                reason = "bad_date"
            elif minute is None:
                reason = "bad_time"
            elif not integer:
                reason = "not_integer"
            elif not _phone_ok(body.get("phone"), "[0-9]*"):
                reason = "bad_phone"
            elif duration not in (24, 48, 72):
                reason = "bad_duration"
            else:
                due = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=minute, hours=duration)
        out[r["request_id"]] = (reason is None, reason, due)
    return out


def order_services(requests, users):
    users_by_id = {u["id"]: u for u in users}
    out = {}
    for r in _first_deliveries(requests, "service_order"):
        body = _body(r["body"])
        reason, lines = None, []
        if body is None:
            reason = "bad_json"
        else:
            kind, branch = _text(body.get("kind")), _text(body.get("branch"))
            if kind not in ("general", "lab"):
                reason = "bad_kind"
            elif branch not in BRANCH_PREFIX:
                reason = "unknown_branch"
            elif not _may_write(users_by_id.get(r["user_id"]), branch):
                reason = "forbidden"
            elif _blank(body.get("anketa_number")):
                reason = "missing_patient"
            else:
                if "services" in body:
                    listed = body["services"] if isinstance(body["services"], list) else []
                else:
                    listed = [{k: body.get(k) for k in ["category", "service_name", "price", "doctor"]}]
                kept = [(i, x) for i, x in enumerate(listed)
                        if isinstance(x, dict) and not _blank(x.get("service_name"))]

                def price_ok(p):
                    return (p is None or _json_int(p) or (isinstance(p, str) and (
                        _text(p) == "" or re.fullmatch(r"[+-]?[0-9]+", _text(p)) is not None)))
                if any(_blank(x.get("doctor")) for _, x in kept):
                    reason = "missing_doctor"
                elif any(not price_ok(x.get("price")) for _, x in kept):
                    reason = "bad_price"
                elif not kept:
                    reason = "no_lines"
                else:
                    for i, x in kept:
                        p = x.get("price")
                        price = 0 if p is None or (isinstance(p, str) and _text(p) == "") else int(_text(p))
                        lines.append((i, _text(x.get("service_name")), _text(x.get("doctor")), price))
        out[r["request_id"]] = (reason is None, reason, sorted(lines))
    return out


def write_doctor_notes(requests, patients, users):
    users_by_id = {u["id"]: u for u in users}
    numbers = {p["anketa_number"] for p in patients}
    out = {}
    for r in _first_deliveries(requests, "note"):
        body = _body(r["body"])
        reason, doctor = None, None
        author = users_by_id.get(r["user_id"])
        note_type = None
        if body is None:
            reason = "bad_json"
        else:
            note_type = "diagnosis" if _blank(body.get("note_type")) else _text(body.get("note_type"))
            number = _text(body.get("anketa_number"))
            if author is None or author["active"] != 1 or author["role"] != "doctor":
                reason = "forbidden"
            elif note_type not in ("diagnosis", "echo", "holter", "stress"):
                reason = "bad_type"
            elif not number:
                reason = "missing_patient"
            elif _blank(body.get("diagnosis")):
                reason = "missing_diagnosis"
            elif note_type != "diagnosis" and _blank(body.get("prescription")) and _blank(body.get("notes")):
                reason = "missing_result"
            elif number not in numbers:
                reason = "unknown_patient"
            else:
                doctor = author["doctor_name"] if not _blank(author["doctor_name"]) else author["username"]
        out[r["request_id"]] = (reason is None, reason, doctor, note_type if reason is None else None)
    return out


def create_users(requests, users):
    users_by_id = {u["id"]: u for u in users}
    names = {u["username"] for u in users}
    out = {}
    for r in _first_deliveries(requests, "user"):
        body = _body(r["body"])
        reason, role = None, None
        submitter = users_by_id.get(r["user_id"])
        if body is None:
            reason = "bad_json"
        else:
            username = _text(body.get("username"))
            role = "staff" if _blank(body.get("role")) else _text(body.get("role"))
            if submitter is None or submitter["active"] != 1 or submitter["role"] != "admin":
                reason = "forbidden"
            elif not username:
                reason = "missing_username"
            elif role not in ("admin", "manager", "staff", "doctor"):
                reason = "bad_role"
            elif role == "staff" and _blank(body.get("branch")):
                reason = "missing_branch"
            elif role == "doctor" and _blank(body.get("doctor_name")):
                reason = "missing_doctor_name"
            elif username in names:
                reason = "username_taken"
            else:
                names.add(username)
        out[r["request_id"]] = (reason is None, reason, role if reason is None else None)
    return out


def apply_deletions(requests, users, tables, notes):
    users_by_id = {u["id"]: u for u in users}
    rows = {name: {row["id"]: row for row in table} for name, table in tables.items()}
    authors = {n["created_by"] for n in notes if n["created_by"] is not None}
    out = {}
    for r in _first_deliveries(requests, "delete"):
        body = _body(r["body"])
        submitter = users_by_id.get(r["user_id"])
        admin = submitter is not None and submitter["active"] == 1 and submitter["role"] == "admin"
        reason = None
        if body is None:
            reason = "bad_json"
        else:
            table = _text(body.get("entity"))
            raw = body.get("entity_id")
            try:
                key = int(raw) if raw is not None and not isinstance(raw, bool) and float(raw) == int(float(raw)) else None
            except (TypeError, ValueError):
                key = None
            if table not in rows:
                reason = "unknown_table"
            elif table == "users" and not admin:
                reason = "forbidden"
            elif table == "users" and admin and key == r["user_id"]:
                reason = "self"
            elif key not in rows[table]:
                reason = "not_found"
            elif not admin and rows[table][key]["branch"] != (submitter or {}).get("branch"):
                reason = "forbidden"
            elif table == "users" and key in authors:
                reason = "authored_notes"
            else:
                del rows[table][key]
        out[r["request_id"]] = (reason is None, reason)
    return out


TABLES = {"patient": "patients", "appointment": "appointments", "holter": "holters", "service_order": "service_orders",
          "note": "doctor_notes", "user": "users"}


def apply_log(requests, given):
    """Outcomes and row changes of a log applied one request at a time: ({id: (entity, ok, reason)}, {(table, id, change, request)})."""
    tables = {name: list(rows) for name, rows in given.items()}
    highest = {name: max((row["id"] for row in rows), default=0) for name, rows in tables.items()}
    first = {}
    for r in requests:
        if r["request_id"] not in first or r["received_at"] < first[r["request_id"]]["received_at"]:
            first[r["request_id"]] = r
    outcomes, changes = {}, set()
    for key in sorted(first):
        r = first[key]
        entity, body = r["entity"], _body(r["body"]) or {}
        if entity == "delete":
            kept = {n: tables[n] for n in ["patients", "appointments", "holters", "service_orders", "users"]}
            ok, reason = apply_deletions([r], tables["users"], kept, tables["doctor_notes"])[key]
            if ok:
                name, gone = _text(body["entity"]), int(body["entity_id"])
                tables[name] = [row for row in tables[name] if row["id"] != gone]
                changes.add((name, gone, "removed", key))
            outcomes[key] = (entity, ok, reason)
            continue
        if entity not in TABLES:
            continue
        branch, rows = _text(body.get("branch")), [{}]
        if entity == "patient":
            ok, reason, number = register_patients([r], tables["patients"], tables["users"])[key]
            rows = [{"anketa_number": number, "branch": branch}]
        elif entity == "appointment":
            ok, reason, doctors = book_appointments([r], tables["appointments"], tables["users"])[key]
            if ok:
                minute = _minute(body["appointment_time"])
                rows = [{"appointment_date": _date(body["appointment_date"]), "appointment_time": f"{minute // 60:02d}:{minute % 60:02d}",
                         "doctor": d, "branch": branch} for d in doctors]
        elif entity == "holter":
            ok, reason, _ = issue_holters([r], tables["users"])[key]
            rows = [{"branch": branch}]
        elif entity == "service_order":
            ok, reason, lines = order_services([r], tables["users"])[key]
            rows = [{"branch": branch} for _ in lines]
        elif entity == "note":
            ok, reason, _, _ = write_doctor_notes([r], tables["patients"], tables["users"])[key]
            rows = [{"created_by": r["user_id"]}]
        else:
            ok, reason, role = create_users([r], tables["users"])[key]
            rows = [{"username": _text(body.get("username")), "role": role, "active": 1, "branch": branch if role == "staff" else None,
                     "doctor_name": _text(body.get("doctor_name")) if role in ("doctor", "manager") else None}]
        outcomes[key] = (entity, ok, reason)
        for row in rows if ok else []:
            name = TABLES[entity]
            highest[name] += 1
            tables[name].append({**row, "id": highest[name]})
            changes.add((name, highest[name], "added", key))
    return outcomes, changes
