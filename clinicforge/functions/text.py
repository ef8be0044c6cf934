"""Text expressions: stripping, blank tests, phone checks, LIKE terms, escaping, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def strip(col: Column) -> Column:
    """Remove outer white space of any kind (tabs, no-break spaces), keeping NULL."""
    return F.regexp_replace(col, r"(?U)^\s+|(?U)\s+$", "")


def is_blank(col: Column) -> Column:
    """NULL, or nothing left after stripping."""
    return col.isNull() | (strip(col) == "")


def empty_to_null(col: Column) -> Column:
    """NULL when the value is exactly ``''``."""
    return F.when(col == "", F.lit(None)).otherwise(col)


def phone_ok(col: Column, plus_alone: bool = False) -> Column:
    """Blank, or ASCII digits once spaces and leading ``+`` signs are removed.

    ``plus_alone`` tells whether a ``+`` with nothing behind it passes too.
    """
    raw = F.coalesce(col, F.lit(""))
    compact = F.regexp_replace(F.regexp_replace(raw, " ", ""), r"^\++", "")
    return (strip(raw) == "") | compact.rlike("^[0-9]*$" if plus_alone else "^[0-9]+$")


def fold_ascii(col: Column) -> Column:
    """Lower-case ASCII letters only; other scripts keep their case."""
    return F.translate(col, UPPER_ASCII, LOWER_ASCII)


def like_term(term: Column) -> Column:
    """A ``%term%`` LIKE pattern over ASCII-folded text.

    ``%`` and ``_`` in the term stay wildcards; a backslash is doubled so it
    is matched literally.
    """
    escaped = F.regexp_replace(fold_ascii(term), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def html_escape(col: Column) -> Column:
    """Escape ``& < > " '`` for printing (``&`` first); NULL becomes ``''``."""
    out = F.coalesce(col, F.lit(""))
    for raw, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def join_name(*parts: Column) -> Column:
    """Parts joined by single spaces, skipping NULL and ``''`` parts."""
    return F.concat_ws(" ", *[empty_to_null(p) for p in parts])


def trailing_number(col: Column) -> Column:
    """The trailing run of ASCII digits of the stripped text as a whole number of up to 38 digits (NULL if none).

    Longer ones raise, as the next number could not be told.
    """
    digits = F.regexp_extract(strip(col), "([0-9]+)$", 1)
    return F.when(digits == "", F.lit(None)).otherwise(digits).cast("decimal(38,0)")


def record_number(prefix: Column, n: Column) -> Column:
    """``PREFIX-NNNNNN``, with six digits at least."""
    digits = n.cast("decimal(38,0)").cast("string")
    return F.concat(prefix, F.lit("-"), F.lpad(digits, F.greatest(F.length(digits), F.lit(6)), "0"))
