"""Risk that an active user makes no clean transaction in the next 90 days.

Users count as active at a cut-off day when they have a clean transaction in
the year before it. For each active user, features are computed from their
clean transactions before the cut-off: days since the last one, rows in the
last 90 and 365 days, spend in the last year, distinct merchants and days
since the first one.

A logistic regression (Spark MLlib, trained in parallel over partitions) is
fitted at the cut-off ``as_of - 90 days``, where what happened next is known:
a user lapsed when they have no clean transaction in the 90 days from it.
The model then scores every user active at ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ReportConfig
from cardpulse.functions import midnight
from cardpulse.session import shared_dir

WINDOW_DAYS = 90
ACTIVE_DAYS = 365
FEATURES = ["recency_days", "rows_90", "rows_365", "log_spend_365", "merchants_365", "tenure_days"]


def _dated(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())


def features_at(clean: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per user active in the year before ``cutoff``, with the model's features."""
    rows = _dated(clean).filter(F.col("transaction_date") < midnight(cutoff))
    day = F.to_date("transaction_date")
    age = F.datediff(F.lit(cutoff), day)
    per_user = rows.groupBy("user_id").agg(
        F.min(age).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        F.count(F.when(age <= WINDOW_DAYS, F.lit(1))).alias("rows_90"),
        F.count(F.when(age <= ACTIVE_DAYS, F.lit(1))).alias("rows_365"),
        F.sum(F.when(age <= ACTIVE_DAYS, F.col("spend_minor"))).alias("spend_365"),
        F.count_distinct(F.when(age <= ACTIVE_DAYS, F.col("merchant"))).alias("merchants_365"),
    )
    return per_user.filter(F.col("rows_365") > 0).select(
        "user_id",
        F.col("recency_days").cast("double"),
        F.col("rows_90").cast("double"),
        F.col("rows_365").cast("double"),
        F.log1p(F.coalesce(F.col("spend_365"), F.lit(0)).cast("double") / 100).alias("log_spend_365"),
        F.col("merchants_365").cast("double"),
        F.col("tenure_days").cast("double"),
    )


def lapse_labels(clean: DataFrame, cutoff: dt.date) -> DataFrame:
    """``user_id, returned``: users with a clean row in the 90 days from ``cutoff``."""
    end = cutoff + dt.timedelta(days=WINDOW_DAYS)
    return (
        _dated(clean)
        .filter((F.col("transaction_date") >= midnight(cutoff)) & (F.col("transaction_date") < midnight(end)))
        .select("user_id")
        .distinct()
        .withColumn("returned", F.lit(True))
    )


def training_set(clean: DataFrame, cutoff: dt.date) -> DataFrame:
    """Features at ``cutoff`` with ``lapsed`` 1.0 for users without a clean row in the next 90 days."""
    features = features_at(clean, cutoff)
    labels = lapse_labels(clean, cutoff)
    return features.join(labels, "user_id", "left").withColumn(
        "lapsed", F.when(F.col("returned"), F.lit(0.0)).otherwise(F.lit(1.0))
    ).drop("returned")


def train(clean: DataFrame, cutoff: dt.date) -> PipelineModel:
    """Fit the lapse model on users active at ``cutoff``, labelled by the next 90 days."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="lapsed", maxIter=50, regParam=0.01),
        ]
    )
    # One row per active user, written once: the scaler and every iteration of
    # the regression then read it instead of recomputing the features.
    shared_dir(clean.sparkSession)
    return pipeline.fit(training_set(clean, cutoff).checkpoint())


def score(model: PipelineModel, clean: DataFrame, cutoff: dt.date) -> DataFrame:
    """Lapse probability of every user active at ``cutoff``."""
    scored = model.transform(features_at(clean, cutoff))
    return scored.select(
        "user_id",
        vector_to_array("probability")[1].alias("lapse_probability"),
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("rows_90").cast("bigint").alias("rows_90"),
        F.col("rows_365").cast("bigint").alias("rows_365"),
        F.col("merchants_365").cast("bigint").alias("merchants_365"),
    )


def user_lapse_risk(clean: DataFrame, config: ReportConfig) -> DataFrame:
    """Train at ``as_of`` minus 90 days and score the users active at ``as_of``.

    Rows dated before the earliest report day are placeholders and would
    stretch the tenure of their users by decades; they are left out.
    """
    dated = clean.filter(F.col("transaction_date") >= midnight(config.fallback_start))
    model = train(dated, config.as_of - dt.timedelta(days=WINDOW_DAYS))
    return score(model, dated, config.as_of)
