"""From raw documents to training data: filter, drop near-copies, redact secrets, mix sources, encode.

Every stage takes what the one before has kept, written as Parquet, and decides about whole texts.
All stages but the last return the columns of the documents; the last one also tells the mixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.llm.jaccard_join import similar_groups
from clinicforge.llm.mixing import mix_sources, tempered_weights
from clinicforge.llm.pieces import default_vocabulary, encode_texts, read_vocabulary
from clinicforge.llm.quality_model import keep_good, learn_quality, with_features
from clinicforge.llm.secrets import learn_random_strings, redact_secrets
from clinicforge.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good; the others go."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return keep_good(docs, learn_quality(stored(with_features(docs), "features"), trusted))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group whose sets of five words are alike to four fifths."""
    first = similar_groups(docs, size=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and other secrets replaced by a mark."""
    clean = redact_secrets(docs, learn_random_strings(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in an order that keeps every source at its target weight."""
    return mix_sources(docs, tempered_weights(docs)).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as piece ids, checked by decoding, with the slot that each has in the mixed order.

    Files do not keep the order of rows, so the slots are worked out again; they depend only on the documents.
    """
    mixed = mix_sources(docs, tempered_weights(docs))
    return encode_texts(mixed, read_vocabulary(default_vocabulary()), others=("mix_slot",))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-copies", drop_near_copies),
    ("secret scan", redact_documents),
    ("source mixing", mix_documents),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
