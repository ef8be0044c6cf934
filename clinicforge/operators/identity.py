"""Registrations of the same person, linked by shared phone, passport or email.

Clusters are the connected components of the graph that joins every registration to
the first registration with the same link key, so a key shared by very many
registrations adds one edge for each of them and no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicforge.functions.graph import component_labels
from clinicforge.functions.text import fold_ascii


def link_keys(patients: DataFrame) -> DataFrame:
    """(patient_id, key) edges: phone digits (6 or more), exact passport, ASCII-lower-cased email."""
    digits = F.regexp_replace(F.coalesce(F.col("phone"), F.lit("")), "[^0-9]", "")
    email = fold_ascii(F.col("email"))
    keys = F.array(
        F.when(F.length(digits) >= 6, F.concat(F.lit("phone:"), digits)),
        F.when(F.col("passport").isNotNull() & (F.col("passport") != ""), F.concat(F.lit("passport:"), F.col("passport"))),
        F.when(F.col("email").isNotNull() & (F.col("email") != ""), F.concat(F.lit("email:"), email)))
    return (patients.select(F.col("id").alias("patient_id"), F.explode(keys).alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def identity_clusters(patients: DataFrame) -> DataFrame:
    """(patient_id, cluster_id, cluster_size): cluster_id is the smallest id in the component."""
    keys = link_keys(patients)
    first = keys.groupBy("key").agg(F.min("patient_id").alias("first_id"))
    edges = keys.join(first, "key").where("patient_id <> first_id")
    labels = component_labels(edges, "patient_id", "first_id")
    clusters = (patients.select(F.col("id").alias("patient_id"))
                .join(labels.withColumnRenamed("node", "patient_id"), "patient_id", "left")
                .select("patient_id", F.coalesce("component", "patient_id").alias("cluster_id")))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("patient_id", "cluster_id", "cluster_size")


PATIENT_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE k AS (
  SELECT id, 'phone:' || regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS key FROM patients
   WHERE length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) >= 6
  UNION SELECT id, 'passport:' || passport FROM patients WHERE passport IS NOT NULL AND passport <> ''
  UNION SELECT id, 'email:' || translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   FROM patients WHERE email IS NOT NULL AND email <> ''),
pe AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b ON a.key = b.key AND a.id <> b.id),
walk(p, c) AS (SELECT id, id FROM patients UNION SELECT pe.b, walk.c FROM walk JOIN pe ON pe.a = walk.p),
lab AS (SELECT p AS patient_id, min(c) AS cluster_id FROM walk GROUP BY p)
SELECT patient_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
"""
