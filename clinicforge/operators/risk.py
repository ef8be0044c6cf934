"""No-show risk of future appointments, learned from past attendance.

Features per appointment: booking lead time, start hour, weekday, branch,
whether the booking names a patient, and that patient's history (past
appointments, past no-shows and service lines). An appointment's history are the
appointments before it alone: running counts per number, cut by month so that no
task holds all of a frequent patient. Walk-ins without a number have none. A logistic regression is fitted with Spark ML, so
training is a distributed aggregation over the past appointments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicforge.config import BRANCHES
from clinicforge.functions.dates import time_minute
from clinicforge.functions.sequence import prefix_scan

FEATURES = ["lead_days", "start_hour", "weekend", "named", "prior_visits", "prior_no_shows", "no_show_share",
            "service_lines", *[f"branch_{p}" for _, p in BRANCHES]]


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def appointment_features(appointments: DataFrame, services: DataFrame, as_of) -> DataFrame:
    """Feature columns for every appointment, with ``label`` (1 = no-show) on past attended ones."""
    day = F.lit(_d(as_of))
    named = F.col("anketa_number").isNotNull() & (F.col("anketa_number") != "")
    base = appointments.select(
        "id", "anketa_number", "appointment_date", "appointment_time", "doctor", "branch", "status",
        F.to_date("created_at").alias("_booked"), named.alias("_named"),
        F.when((F.col("appointment_date") < day) & F.col("status").isin("arrived", "no_show"),
               (F.col("status") == "no_show").cast("double")).alias("label"))
    counted = {"visits": F.col("label").isNotNull().cast("double"), "no_shows": F.coalesce("label", F.lit(0.0))}
    history = prefix_scan(base.where("_named"), ["anketa_number"], [F.col("appointment_date"), F.col("appointment_time"), F.col("id")],
                          F.coalesce(F.trunc("appointment_date", "month"), F.lit("0001-01-01").cast("date")), sums=counted, before=True)
    walk_ins = base.where("NOT _named").select("*", *[F.lit(0.0).alias(c) for c in counted])
    lines = (services.where(F.col("anketa_number").isNotNull() & (F.col("anketa_number") != ""))
             .where(F.col("created_at") < F.lit(dt.datetime.combine(_d(as_of), dt.time())))
             .groupBy("anketa_number").agg(F.count(F.lit(1)).alias("service_lines")))
    joined = history.unionByName(walk_ins).join(lines, "anketa_number", "left")
    minute = time_minute(F.col("appointment_time"))
    return joined.select(
        "id", "anketa_number", "appointment_date", "appointment_time", "doctor", "status", "label",
        F.greatest(F.datediff("appointment_date", "_booked"), F.lit(0)).cast("double").alias("lead_days"),
        (F.coalesce(minute, F.lit(0)) / 60.0).alias("start_hour"),
        (F.weekday("appointment_date") >= 5).cast("double").alias("weekend"),
        F.col("_named").cast("double").alias("named"),
        F.col("visits").alias("prior_visits"), F.col("no_shows").alias("prior_no_shows"),
        F.when(F.col("visits") > 0, F.col("no_shows") / F.col("visits")).otherwise(F.lit(0.0)).alias("no_show_share"),
        F.coalesce("service_lines", F.lit(0)).cast("double").alias("service_lines"),
        *[(F.col("branch") == b).cast("double").alias(f"branch_{p}") for b, p in BRANCHES])


def fit_no_show_model(training: DataFrame, reg: float = 0.01):
    """Fit scaling and a logistic regression on rows with a label."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=25),
    ])
    return pipeline.fit(training)


def no_show_risk(appointments: DataFrame, services: DataFrame, as_of) -> DataFrame:
    """Risk of no-show for every scheduled appointment on or after ``as_of``."""
    feats = appointment_features(appointments, services, as_of)
    model = fit_no_show_model(feats.where(F.col("label").isNotNull()))
    future = feats.where((F.col("appointment_date") >= F.lit(_d(as_of))) & (F.col("status") == "scheduled"))
    scored = model.transform(future)
    return scored.select("id", "anketa_number", "appointment_date", "appointment_time", "doctor",
                         vector_to_array(F.col("probability"))[1].alias("risk"))
