"""Quality rules with thresholds that follow each language and source.

Counts of words, symbols, repeated lines and repeated passages are taken from whole texts.
Their usual range is read from quantile sketches for each language and source, which are counts
of values in narrow bins; the sketches are merged to one for each language where a source has too few texts. A text far outside the
range of its group is rejected, next to fixed rules that hold everywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicforge.session import stored

SPACE = "[ \\t-\\r]+"
#: Groups with fewer texts use the thresholds of their language.
LEAST_TEXTS = 100
#: How many times the middle half of a group a text may lie outside of it.
REACH = 4.0
#: (measure, least width of the middle half, whether low values count too).
MEASURES = (("word_length", 0.5, True), ("symbol_share", 0.03, False),
            ("dup_line_share", 0.05, False), ("repeat_share", 0.04, False))
#: Bins of the sketches: their relative width, and the value below which they are equally wide.
STEP, LINEAR = 0.02, 0.01


def _pairs(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def _after(items: str, n: int) -> Column:
    return F.slice(items, n + 1, F.greatest(F.size(items) - n, F.lit(0)))


def text_measures(docs: DataFrame, text: str = "text", key: str = "doc_id", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """(key, groups, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines) of every row.

    Words repeat when a window of five words around them occurs twice in the text. Every step is
    linear, or a sort within one text, and uses each array by itself so that none is built again
    for each of its elements.
    """
    d = docs.select(docs[key].alias(key), *[docs[g].alias(g) for g in groups], F.coalesce(docs[text], F.lit("")).alias("_text"))
    d = d.select("*", F.array_remove(F.split("_text", SPACE), "").alias("_words"),
                 F.transform(F.filter(F.split("_text", "\n"), lambda x: F.length(F.regexp_replace(x, SPACE, "")) > 0),
                             lambda x: F.xxhash64(x)).alias("_lines"),
                 F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols")).drop("_text")
    d = d.select("*", F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
                 F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                 (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                 F.transform("_words", lambda w: F.xxhash64(w)).alias("_one")).drop("_words", "_lines")
    d = d.withColumn("_two", _pairs(F.col("_one"), _after("_one", 1)))
    d = d.withColumn("_four", _pairs(F.col("_two"), _after("_two", 2)))
    d = d.withColumn("_five", F.slice(_pairs(F.col("_four"), _after("_one", 4)), 1, F.greatest(F.size("_one") - 4, F.lit(0))))
    # Texts without a repeated window skip the rest: their arrays are null.
    d = d.withColumn("_sorted", F.when(F.size(F.array_distinct("_five")) < F.size("_five"), F.sort_array(
        F.transform("_five", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_one", "_two", "_four", "_five")
    d = d.withColumn("_next", F.zip_with("_sorted", _after("_sorted", 1), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
    d = d.withColumn("_twice", F.zip_with("_next", F.slice(F.concat(F.array(F.lit(False)), "_next"), 1, F.greatest(F.size("_next"), F.lit(0))), lambda a, b: a | b))
    d = d.withColumn("_at", F.sort_array(F.filter(F.zip_with("_sorted", "_twice", lambda a, t: F.when(t, a["i"])), lambda i: i.isNotNull())))
    covered = F.aggregate(F.zip_with("_at", _after("_at", 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(5)), F.lit(5))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return d.select(key, *groups, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "n_lines")


def _shares(measures: DataFrame) -> DataFrame:
    some = F.col("n_words") > 0
    return measures.withColumns({
        "word_length": F.when(some, F.col("word_chars") / F.col("n_words")),
        "symbol_share": F.when(some, F.col("n_symbols") / F.col("word_chars")),
        "dup_line_share": F.when(some, F.col("n_dup_lines") / F.col("n_lines")),
        "repeat_share": F.when(some, F.col("n_repeat_words") / F.col("n_words"))})


def _sketches(measures: DataFrame, language: str, source: str) -> DataFrame:
    """(language, source, measure, bin, n): how many texts of each group have a measure in each bin.

    Bins are equally wide below 0.01 and 2% apart beyond, so any quantile is known that closely.
    Sketches are merged by adding up bins, and come out the same however the rows are dealt.
    """
    values = F.array(*[F.struct(F.lit(m[0]).alias("measure"), F.col(m[0]).alias("value")) for m in MEASURES])
    place = F.when(F.col("value") < LINEAR, F.floor(F.col("value") / (LINEAR * STEP)) - F.lit(int(1 / STEP))).otherwise(
        F.floor(F.log(F.col("value") / LINEAR) / math.log1p(STEP)))
    return (_shares(measures).where("n_words > 0").select(language, source, F.inline(values))
            .groupBy(language, source, "measure", place.alias("bin")).agg(F.count(F.lit(1)).alias("n")))


def _fences(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, n, and low_ and high_ bounds of each measure), from merged sketches."""
    merged = sketches.groupBy(*groups, "measure", "bin").agg(F.sum("n").alias("n"))
    own = Window.partitionBy(*groups, "measure")
    upto = F.sum("n").over(own.orderBy("bin"))
    placed = merged.select(*groups, "measure", "bin", upto.alias("upto"), F.sum("n").over(own).alias("total"))
    value = F.when(F.col("bin") < 0, (F.col("bin") + int(1 / STEP)) * LINEAR * STEP).otherwise(LINEAR * F.pow(F.lit(1 + STEP), F.col("bin")))
    bounds = []
    for name, least, both in MEASURES:
        q1, q3 = (F.min(F.when((F.col("measure") == name) & (F.col("upto") >= q * F.col("total")), value)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(q3 - q1, F.lit(least))
        bounds += [(q1 - reach if both else F.lit(float("-inf"))).alias(f"low_{name}"), (q3 + reach).alias(f"high_{name}")]
    return placed.groupBy(*groups).agg(F.max("total").alias("n"), *bounds)


def adaptive_thresholds(measures: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Bounds of every measure for each language and source that has a text with words."""
    sketches = stored(_sketches(measures, language, source), "sketches")
    own, wide = _fences(sketches, [language, source]).alias("own"), _fences(sketches, [language]).alias("wide")
    bounds = [f"{side}_{m[0]}" for m in MEASURES for side in ("low", "high")]
    enough = F.col("own.n") >= LEAST_TEXTS
    return (own.join(wide, F.col(f"own.{language}").eqNullSafe(F.col(f"wide.{language}")))
            .select(F.col(f"own.{language}").alias(language), F.col(f"own.{source}").alias(source),
                    *[F.when(enough, F.col(f"own.{b}")).otherwise(F.col(f"wide.{b}")).alias(b) for b in bounds]))


def apply_quality_rules(measures: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """The measures with base_failed and kept for every row.

    ``base_failed``: fewer than ten words, or more than a fifth of them repeated. Null texts
    count as empty and fail; null languages and sources are groups of their own.
    """
    limits = adaptive_thresholds(measures, language, source).alias("t")
    m = _shares(measures).alias("m")
    inside = F.lit(True)
    for name, _, _ in MEASURES:
        inside &= F.coalesce(F.col(f"m.{name}").between(F.col(f"t.low_{name}"), F.col(f"t.high_{name}")), F.lit(True))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    same = F.col(f"m.{language}").eqNullSafe(F.col(f"t.{language}")) & F.col(f"m.{source}").eqNullSafe(F.col(f"t.{source}"))
    return m.join(limits, same, "left").select(*[F.col(f"m.{c}") for c in measures.columns], failed.alias("base_failed"),
                                               (~failed & inside).alias("kept"))


def filter_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it passes the fixed and the adaptive rules."""
    measures = stored(text_measures(spark.read.parquet(f"{root}/documents.parquet")), "measures")
    return apply_quality_rules(measures).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                "n_repeat_words", "base_failed", "kept")
