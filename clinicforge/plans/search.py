"""Search and lookup jobs over a register folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicforge.operators import search
from clinicforge.sources.tables import read_table


def search_patients(spark: SparkSession, root: str) -> DataFrame:
    return search.search_patients(read_table(spark, root, "requests"), read_table(spark, root, "patients"))


def lookup_patients(spark: SparkSession, root: str) -> DataFrame:
    return search.lookup_patients(read_table(spark, root, "requests"), read_table(spark, root, "patients"),
                                  read_table(spark, root, "users"))
