"""Clinic configuration: branches, opening hours, booking slots and specialty rules.

These values are business rules of the register, kept as data so a site can
change them without touching the jobs.
"""

from __future__ import annotations

# Configured branches and the record-number prefix each one hands out.
BRANCHES: list[tuple[str, str]] = [("Terrace", "T"), ("Northgate", "N")]

# Opening hours as (branch, weekday with Monday = 0, open minute, close minute).
# Start inclusive, end exclusive; a branch/day without a row is closed.
_WEEKDAYS = range(0, 5)
HOURS: list[tuple[str, int, int, int]] = (
    [("Terrace", d, 8 * 60, 20 * 60) for d in _WEEKDAYS]
    + [("Terrace", 5, 10 * 60, 18 * 60), ("Terrace", 6, 10 * 60, 18 * 60)]
    + [("Northgate", d, 8 * 60, 20 * 60) for d in _WEEKDAYS]
    + [("Northgate", 5, 9 * 60, 18 * 60)]
)

# Calendar slots: every 30 minutes from 08:00 to 17:30, then every 10 minutes
# from 18:00 to 19:50 (32 a day).
SLOT_MINUTES: list[int] = list(range(8 * 60, 18 * 60, 30)) + list(range(18 * 60, 20 * 60, 10))
SLOTS: list[str] = [f"{m // 60:02d}:{m % 60:02d}" for m in SLOT_MINUTES]

# Specialty rules, tried in order: the first stem contained in the lower-cased
# specialty decides, and a general catalog item is allowed when its lower-cased
# "category name label" text contains one of the listed words.
SPECIALTY_RULES: list[tuple[int, str, list[str]]] = [
    (1, "cardiolog", ["heart", "ecg", "echo", "holter", "pressure", "stress", "home"]),
    (2, "neurolog", ["neurolog"]),
    (3, "endocrinolog", ["endocrinolog"]),
    (4, "rheumatolog", ["rheumatolog"]),
    (5, "therap", ["therap"]),
]

ROLES = ["admin", "manager", "staff", "doctor"]
MANAGEMENT_ROLES = ["admin", "manager"]
NOTE_TYPES = ["diagnosis", "echo", "holter", "stress"]
RESULT_NOTE_TYPES = ["echo", "holter", "stress"]
HOLTER_DURATIONS = [24, 48, 72]
SERVICE_KINDS = ["general", "lab"]

# Session idle limit in minutes.
SESSION_IDLE_MINUTES = 15

# Tables whose rows carry a branch column and appear in list views.
BRANCH_SCOPED_TABLES = ["patients", "appointments", "holters", "service_orders"]
# Tables whose rows may be deleted through delete requests.
DELETABLE_TABLES = ["patients", "appointments", "holters", "service_orders", "users"]
# Tables numbered by an increasing id.
NUMBERED_TABLES = [
    "patients", "appointments", "holters", "service_orders", "doctors", "doctor_notes", "users", "audit_log",
]
CLINICAL_TABLES = ["patients", "appointments", "holters", "service_orders", "doctors", "doctor_notes"]
FULL_TABLES = CLINICAL_TABLES + ["users", "sessions", "audit_log"]
