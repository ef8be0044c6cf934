"""The shipped price list, flattened to one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First amount quoted in a label: digits with optional ',' thousands groups,
# not glued to a letter or digit (so the "K8" of an item name is no amount).
_AMOUNT = r"(?<![\p{L}\p{N}_])([0-9]+(?:,[0-9]{3})*)"


def load_service_catalog(catalog: DataFrame) -> DataFrame:
    """(kind, position, category, name, price, label), one row per item.

    ``position`` is the 0-based index in the kind's list; a missing price is
    read from the first amount quoted in the label.
    """
    items = catalog.select("kind", F.posexplode("items").alias("position", "item"))
    quoted = F.regexp_extract(F.col("item.label"), _AMOUNT, 1)
    from_label = F.when(quoted != "", F.regexp_replace(quoted, ",", "").try_cast("long"))
    return items.select("kind", F.col("position").cast("int").alias("position"),
                        F.col("item.category").alias("category"), F.col("item.name").alias("name"),
                        F.coalesce(F.col("item.price"), from_label).alias("price"),
                        F.col("item.label").alias("label"))


LOAD_SERVICE_CATALOG_SQL = r"""
SELECT kind, CAST(pos - 1 AS INTEGER) AS position, item.category, item.name,
       coalesce(item.price, TRY_CAST(replace(nullif(regexp_extract(item.label, '(^|[^[:alnum:]_])([0-9]+(,[0-9]{3})*)', 2), ''), ',', '') AS BIGINT)) AS price,
       item.label
FROM (SELECT kind, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM service_catalog)
"""
