"""Reading the request log: one row per request id, bodies parsed as JSON variants.

Bodies are untyped JSON. They are parsed once into Spark's ``variant`` type,
which keeps the JSON type of every field, so a check can tell the number 24
from the text "24". Unparseable or non-object bodies are flagged, not dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicforge.functions.text import strip


def requests_of(requests: DataFrame, *entities: str) -> DataFrame:
    """Requests of the given entities, once per request id (earliest delivery).

    Adds ``body_json`` (variant, NULL when unparseable) and ``body_ok``
    (parsed and a JSON object). Deduplication is a partial-aggregated
    ``min_by`` per id, so repeated deliveries never meet in one task. A log
    that ``parse_requests`` already deduplicated and parsed is only filtered.
    """
    if "body_json" in requests.columns:
        return requests.where(F.col("entity").isin(list(entities)))
    picked = requests.where(F.col("entity").isin(list(entities)))
    once = (picked.groupBy("request_id")
            .agg(F.min_by(F.struct("user_id", "received_at", "entity", "body"), F.col("received_at")).alias("r"))
            .select("request_id", "r.*"))
    v = F.try_parse_json(F.col("body"))
    return (once.withColumn("body_json", v)
            .withColumn("body_ok", F.coalesce(F.schema_of_variant(F.col("body_json")).startswith("OBJECT"),
                                              F.lit(False))))


def field(name: str, type_name: str = "string") -> Column:
    """A body field as a Spark value; JSON numbers read as text when ``type_name`` is string."""
    return F.try_variant_get(F.col("body_json"), f"$.{name}", type_name)


def field_text(name: str) -> Column:
    """A body field as text, stripped of outer white space."""
    return strip(field(name))


def field_type(name: str) -> Column:
    """JSON type of a body field: STRING, BIGINT, DECIMAL(..), DOUBLE, VOID (null), ARRAY<..>, NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(F.col("body_json"), f"$.{name}", "variant"))


def has_field(name: str) -> Column:
    """Whether the body has the key, even with a null value."""
    return field_type(name).isNotNull()


def parse_requests(requests: DataFrame) -> DataFrame:
    """Each request id once (earliest delivery, whatever its entity) with its body parsed.

    Jobs that judge several entities of one log share this parse.
    """
    once = (requests.groupBy("request_id")
            .agg(F.min_by(F.struct("user_id", "received_at", "entity", "body"), F.col("received_at")).alias("r"))
            .select("request_id", "r.*"))
    v = F.try_parse_json(F.col("body"))
    return (once.withColumn("body_json", v)
            .withColumn("body_ok", F.coalesce(F.schema_of_variant(F.col("body_json")).startswith("OBJECT"),
                                              F.lit(False))))
