"""Repairing references that only letter case or white space keeps from the patient or doctor they mean."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicforge.functions.text import is_blank, strip

#: Columns of each fact table that name a patient or a doctor.
REFERENCES = {"appointments": {"patient": "anketa_number", "doctor": "doctor"}, "service_orders": {"patient": "anketa_number", "doctor": "doctor"},
              "holters": {"patient": "anketa_number"}, "doctor_notes": {"patient": "anketa_number", "doctor": "doctor"}}


def loose(text: Column) -> Column:
    """Lower case, with single spaces inside and none outside, by Unicode's rules."""
    return F.lower(F.regexp_replace(strip(text), r"(?U)\s+", " "))


def broken_references(tables: dict[str, DataFrame], patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Every reference that equals no register value but is one, or several, of them loosely spelt.

    ``new_value`` is what it means if that is certain. Distinct spellings are looked up, not rows, so that
    frequent ones cost no more than rare ones. Tasks hold the repairs, which are few, and let the rows pass unsorted.
    """
    found = []
    for kind, register in (("patient", patients.select(F.col("anketa_number").alias("value"))), ("doctor", doctors.select(F.col("name").alias("value")))):
        rows = reduce(DataFrame.union, [tables[t].select(F.lit(t).alias("table_name"), "id", F.lit(kind).alias("reference"), F.col(c[kind]).alias("old_value"))
                                        for t, c in REFERENCES.items() if kind in c])
        known = register.where("value IS NOT NULL").distinct()
        meant = known.groupBy(loose(F.col("value")).alias("form")).agg(F.min("value").alias("one"), F.count(F.lit(1)).alias("candidates"))
        rows = rows.where(~is_blank(F.col("old_value")))
        spelt = rows.select("old_value").distinct().join(known, F.col("old_value") == F.col("value"), "left_anti")
        repairs = spelt.join(meant, loose(F.col("old_value")) == F.col("form")).select(
            "old_value", F.when(F.col("candidates") == 1, F.col("one")).alias("new_value"), "candidates")
        found.append(rows.join(repairs.hint("shuffle_hash"), "old_value").select("table_name", "id", "reference", "old_value", "new_value", "candidates"))
    return found[0].union(found[1])


def repaired(table: DataFrame, name: str, repairs: DataFrame) -> DataFrame:
    """The fact table with every certain repair made.

    All repairs of a row are joined to it at once, and tasks hold only them, so whole rows are never sorted.
    """
    columns = REFERENCES[name]
    own = repairs.where((F.col("table_name") == name) & F.col("new_value").isNotNull()).groupBy("id").agg(
        *[F.max(F.when(F.col("reference") == kind, F.col("new_value"))).alias(f"_{kind}") for kind in columns])
    return table.join(own.hint("shuffle_hash"), "id", "left").withColumns(
        {column: F.coalesce(f"_{kind}", column) for kind, column in columns.items()}).select(*table.columns)
