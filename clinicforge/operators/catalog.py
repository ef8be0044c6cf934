"""Specialty rules over the price list: eligible items, catalog search and baskets.

The price list is small and fixed (it does not grow with the register), so
it is the one side that is broadcast. A doctor's eligibility depends only on
which specialty rule applies, so items are expanded once per rule (six
variants of the list) and doctors, searches and baskets meet them through an
equi-join on the rule number instead of a doctor-by-item product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicforge.config import SPECIALTY_RULES
from clinicforge.functions.text import strip
from clinicforge.operators.requests import field, requests_of


def specialty_rule(specialty: Column) -> Column:
    """Number of the first rule whose stem the lower-cased specialty contains; 0 = no limit."""
    s = F.lower(F.coalesce(specialty, F.lit("")))
    out = F.lit(0)
    for number, stem, _ in reversed(SPECIALTY_RULES):
        out = F.when(s.contains(stem), F.lit(number)).otherwise(out)
    return out


def _item_text() -> Column:
    return F.lower(F.concat_ws(" ", "category", "name", "label"))


def items_by_rule(items: DataFrame) -> DataFrame:
    """Each catalog item once per rule that allows it (rule 0 allows everything).

    Lab items are open to all rules; a general item is allowed under a rule
    when its text contains one of the rule's words.
    """
    text = _item_text()
    allowed = [F.lit(0)]
    for number, _, words in SPECIALTY_RULES:
        ok = (F.col("kind") == "lab")
        for w in words:
            ok = ok | text.contains(w)
        allowed.append(F.when(ok, F.lit(number)))
    return (items.withColumn("rule", F.explode(F.array(*allowed)))
            .where(F.col("rule").isNotNull()))


def eligible_services(doctors: DataFrame, items: DataFrame) -> DataFrame:
    """Every (doctor, item) pair allowed by the specialty rules."""
    d = doctors.select(F.col("id").alias("doctor_id"), F.col("name").alias("doctor"),
                       specialty_rule(F.col("specialty")).alias("rule"))
    return (d.join(F.broadcast(items_by_rule(items)), "rule", "inner")
            .select("doctor_id", "doctor", "kind", "position"))


def _doctor_rules(doctors: DataFrame) -> DataFrame:
    return doctors.select(F.col("name").alias("_dname"), specialty_rule(F.col("specialty")).alias("_drule"))


def _with_rule(df: DataFrame, doctors: DataFrame, doctor_col: str) -> DataFrame:
    """Attach the rule of the doctors row named exactly like ``doctor_col`` (0 when none)."""
    rules = _doctor_rules(doctors)
    return (df.join(rules, df[doctor_col] == rules["_dname"], "left")
            .withColumn("rule", F.coalesce("_drule", F.lit(0))).drop("_dname", "_drule"))


def search_catalog(requests: DataFrame, doctors: DataFrame, items: DataFrame) -> DataFrame:
    """Every logged catalog search run over the items its doctor may order."""
    searches = (requests_of(requests, "catalog_search").where("body_ok")
                .select("request_id", field("doctor").alias("doctor"),
                        F.lower(F.coalesce(strip(field("term")), F.lit(""))).alias("term")))
    searches = _with_rule(searches, doctors, "doctor")
    allowed = items_by_rule(items).withColumn("_text", _item_text())
    hits = searches.join(F.broadcast(allowed), "rule", "inner")
    return (hits.where((F.col("term") == "") | F.col("_text").contains(F.col("term")))
            .select("request_id", "kind", "position", "category"))


def basket_selections(requests: DataFrame) -> DataFrame:
    return (requests_of(requests, "basket").where("body_ok")
            .select("request_id", field("basket_id", "bigint").alias("basket_id"),
                    field("doctor").alias("doctor"), field("category").alias("category"),
                    field("label").alias("label")))


def basket_lines(selections: DataFrame, doctors: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (basket, doctor, category, label) lines added by the selections, with their price.

    A selection with a label adds the eligible item of its category with that
    label; without a label it adds every eligible item of the category.
    """
    sel = _with_rule(selections, doctors, "doctor")
    allowed = items_by_rule(items).select("rule", F.col("category").alias("_cat"),
                                          F.col("label").alias("_label"), "position", "price")
    hits = sel.join(F.broadcast(allowed),
                    (sel["rule"] == allowed["rule"]) & (sel["category"] == allowed["_cat"])
                    & (sel["label"].isNull() | (sel["label"] == allowed["_label"])), "inner")
    return (hits.groupBy("basket_id", "doctor", F.col("_cat").alias("category"), F.col("_label").alias("label"))
            .agg(F.min_by(F.coalesce("price", F.lit(0)), F.col("position")).alias("price")))


def basket_totals(requests: DataFrame, doctors: DataFrame, items: DataFrame) -> DataFrame:
    """Line count and total per basket; baskets whose selections add nothing show zeros."""
    selections = basket_selections(requests)
    lines = basket_lines(selections, doctors, items)
    totals = lines.groupBy("basket_id").agg(F.count(F.lit(1)).alias("line_count"),
                                            F.sum("price").alias("total"))
    baskets = selections.select("basket_id").distinct()
    return (baskets.join(totals, baskets["basket_id"].eqNullSafe(totals["basket_id"]), "left")
            .select(baskets["basket_id"],
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def category_coverage(requests: DataFrame, doctors: DataFrame, items: DataFrame) -> DataFrame:
    """Per basket, doctor and picked category: eligible items, chosen items and none/some/all."""
    selections = basket_selections(requests)
    lines = basket_lines(selections, doctors, items).select(
        "basket_id", "doctor", "category", "label", F.lit(True).alias("_chosen"))
    picked = _with_rule(selections.select("basket_id", "doctor", "category").distinct(), doctors, "doctor")
    allowed = items_by_rule(items).select("rule", F.col("category").alias("_cat"),
                                          F.col("label").alias("_label"))
    eligible = picked.join(F.broadcast(allowed),
                           (picked["rule"] == allowed["rule"]) & (picked["category"] == allowed["_cat"]), "left")
    marked = eligible.join(
        lines,
        eligible["basket_id"].eqNullSafe(lines["basket_id"]) & eligible["doctor"].eqNullSafe(lines["doctor"])
        & (eligible["_cat"] == lines["category"]) & eligible["_label"].eqNullSafe(lines["label"]), "left")
    counts = marked.groupBy(picked["basket_id"], picked["doctor"], picked["category"]).agg(
        F.count("_cat").alias("eligible"), F.count_if(F.col("_chosen")).alias("chosen"))
    coverage = (F.when(F.col("chosen") == 0, F.lit("none"))
                .when(F.col("chosen") == F.col("eligible"), F.lit("all")).otherwise(F.lit("some")))
    return counts.select("basket_id", "doctor", "category", F.col("eligible").cast("long"),
                         F.col("chosen").cast("long"), coverage.alias("coverage"))


def off_catalog_prices(services: DataFrame, items: DataFrame) -> DataFrame:
    """Service lines whose price differs from the catalog price of the same item."""
    first = (items.groupBy("kind", "category", "name")
             .agg(F.min_by("price", "position").alias("catalog_price")))
    return (services.join(F.broadcast(first),
                          (services["kind"] == first["kind"]) & (services["category"] == first["category"])
                          & (services["service_name"] == first["name"]), "inner")
            .where(F.col("catalog_price").isNotNull() & (F.col("price") != F.col("catalog_price")))
            .select("id", "service_name", "price", "catalog_price"))


_ITEMS_SQL = r"""
items AS (
  SELECT kind, CAST(pos - 1 AS INTEGER) AS position, item.category AS category, item.name AS name,
         coalesce(item.price, TRY_CAST(replace(nullif(regexp_extract(item.label, '(^|[^[:alnum:]_])([0-9]+(,[0-9]{3})*)', 2), ''), ',', '') AS BIGINT)) AS price,
         item.label AS label,
         lower(concat_ws(' ', item.category, item.name, item.label)) AS t
  FROM (SELECT kind, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM service_catalog)),
rules AS (SELECT 0 AS rule UNION ALL SELECT 1 UNION ALL SELECT 2 UNION ALL SELECT 3 UNION ALL SELECT 4 UNION ALL SELECT 5),
ri AS (
  SELECT r.rule, i.* FROM rules r, items i
  WHERE r.rule = 0 OR i.kind = 'lab'
     OR (r.rule = 1 AND (i.t LIKE '%heart%' OR i.t LIKE '%ecg%' OR i.t LIKE '%echo%' OR i.t LIKE '%holter%'
                         OR i.t LIKE '%pressure%' OR i.t LIKE '%stress%' OR i.t LIKE '%home%'))
     OR (r.rule = 2 AND i.t LIKE '%neurolog%') OR (r.rule = 3 AND i.t LIKE '%endocrinolog%')
     OR (r.rule = 4 AND i.t LIKE '%rheumatolog%') OR (r.rule = 5 AND i.t LIKE '%therap%')),
dr AS (
  SELECT id, name, CASE WHEN lower(coalesce(specialty, '')) LIKE '%cardiolog%' THEN 1
                        WHEN lower(coalesce(specialty, '')) LIKE '%neurolog%' THEN 2
                        WHEN lower(coalesce(specialty, '')) LIKE '%endocrinolog%' THEN 3
                        WHEN lower(coalesce(specialty, '')) LIKE '%rheumatolog%' THEN 4
                        WHEN lower(coalesce(specialty, '')) LIKE '%therap%' THEN 5 ELSE 0 END AS rule
  FROM doctors)"""

ELIGIBLE_SERVICES_SQL = "WITH " + _ITEMS_SQL + """
SELECT dr.id AS doctor_id, dr.name AS doctor, ri.kind, ri.position FROM dr JOIN ri ON ri.rule = dr.rule
"""

OFF_CATALOG_PRICES_SQL = "WITH " + _ITEMS_SQL + """,
f AS (SELECT kind, category, name, arg_min(price, position) AS catalog_price FROM items GROUP BY ALL)
SELECT s.id, s.service_name, s.price, f.catalog_price
FROM service_orders s JOIN f ON s.kind = f.kind AND s.category = f.category AND s.service_name = f.name
WHERE f.catalog_price IS NOT NULL AND s.price <> f.catalog_price
"""

_REQUESTS_SQL = """
req AS (
  SELECT request_id, entity, arg_min(body, received_at) AS body
  FROM requests GROUP BY request_id, entity),
ok AS (SELECT request_id, entity, body FROM req WHERE json_valid(body) AND json_type(body) = 'OBJECT')"""

SEARCH_CATALOG_SQL = "WITH " + _ITEMS_SQL + "," + _REQUESTS_SQL + """,
s AS (SELECT request_id, json_extract_string(body, '$.doctor') AS doctor,
             lower(coalesce(trim(json_extract_string(body, '$.term'), ' ' || chr(9) || chr(10) || chr(13)), '')) AS term
      FROM ok WHERE entity = 'catalog_search'),
sr AS (SELECT s.*, coalesce(dr.rule, 0) AS rule FROM s LEFT JOIN dr ON dr.name = s.doctor)
SELECT sr.request_id, ri.kind, ri.position, ri.category
FROM sr JOIN ri ON ri.rule = sr.rule
WHERE sr.term = '' OR contains(ri.t, sr.term)
"""

BASKET_TOTALS_SQL = "WITH " + _ITEMS_SQL + "," + _REQUESTS_SQL + """,
s AS (SELECT request_id, TRY_CAST(json_extract(body, '$.basket_id') AS BIGINT) AS basket_id,
             json_extract_string(body, '$.doctor') AS doctor, json_extract_string(body, '$.category') AS category,
             json_extract_string(body, '$.label') AS label
      FROM ok WHERE entity = 'basket'),
sr AS (SELECT s.*, coalesce(dr.rule, 0) AS rule FROM s LEFT JOIN dr ON dr.name = s.doctor),
lines AS (SELECT sr.basket_id, sr.doctor, ri.category, ri.label, arg_min(coalesce(ri.price, 0), ri.position) AS price
          FROM sr JOIN ri ON ri.rule = sr.rule AND ri.category = sr.category AND (sr.label IS NULL OR sr.label = ri.label)
          GROUP BY ALL),
b AS (SELECT DISTINCT basket_id FROM s)
SELECT b.basket_id, count(lines.price) AS line_count, CAST(coalesce(sum(lines.price), 0) AS BIGINT) AS total
FROM b LEFT JOIN lines ON lines.basket_id IS NOT DISTINCT FROM b.basket_id
GROUP BY b.basket_id
"""
