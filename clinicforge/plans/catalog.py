"""Price-list jobs over a register folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicforge.operators import catalog as cat
from clinicforge.sources.catalog import load_service_catalog as _flatten
from clinicforge.sources.tables import read_table


def _items(spark: SparkSession, root: str) -> DataFrame:
    return _flatten(read_table(spark, root, "service_catalog"))


def load_service_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root)


def eligible_services(spark: SparkSession, root: str) -> DataFrame:
    return cat.eligible_services(read_table(spark, root, "doctors"), _items(spark, root))


def search_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.search_catalog(read_table(spark, root, "requests"), read_table(spark, root, "doctors"),
                              _items(spark, root))


def basket_totals(spark: SparkSession, root: str) -> DataFrame:
    return cat.basket_totals(read_table(spark, root, "requests"), read_table(spark, root, "doctors"),
                             _items(spark, root))


def category_coverage(spark: SparkSession, root: str) -> DataFrame:
    return cat.category_coverage(read_table(spark, root, "requests"), read_table(spark, root, "doctors"),
                                 _items(spark, root))


def off_catalog_prices(spark: SparkSession, root: str) -> DataFrame:
    return cat.off_catalog_prices(read_table(spark, root, "service_orders"), _items(spark, root))
