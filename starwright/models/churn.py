"""Predict listener churn, defined as having no plays in the coming month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.datasets import read_raw
from starwright.functions.times import DAY, epoch_millis
from starwright.models.artifacts import save_report, assign_split
from starwright.plans.star.events import filter_listener_plays
from starwright.scratch import resolve_output_folder, materialize

FEATURES = (
    "idle_days",
    "log_idle_days",
    "tenure_days",
    "log_plays",
    "log_recent_plays",
    "paid_share",
)
RECENT_DAYS = 14


def build_listener_features(events: DataFrame, month: dt.date) -> DataFrame:
    """Build one feature row per listener with plays before ``month``.

    Features use only activity before ``month``. The ``churned`` label is true if the listener has no plays during it.
    """
    first_day = month.replace(day=1)
    start_ms = epoch_millis(first_day)
    end_ms = epoch_millis((first_day + dt.timedelta(days=31)).replace(day=1))
    is_before_month = F.col("ts") < start_ms
    days_ago = F.when(is_before_month, (start_ms - F.col("ts")) / DAY)
    return (
        filter_listener_plays(events.filter(F.col("ts") < end_ms))
        .groupBy("user_id")
        .agg(
            F.min(days_ago).alias("idle_days"),
            F.log1p(F.min(days_ago)).alias("log_idle_days"),
            F.max(days_ago).alias("tenure_days"),
            F.log1p(F.count_if(is_before_month)).alias("log_plays"),
            F.log1p(F.count_if(days_ago <= RECENT_DAYS)).alias("log_recent_plays"),
            F.avg(
                F.when(is_before_month, F.col("level").eqNullSafe("paid").cast("int"))
            ).alias("paid_share"),
            F.bool_and(is_before_month).alias("churned"),
        )
        .filter(F.col("idle_days").isNotNull())
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a lightly regularised logistic regression on the output of :func:`build_listener_features`."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("churned").cast("double"))
    )


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add each listener's ``churn_probability``."""
    return model.transform(features).select(
        *features.columns, vector_to_array("probability")[1].alias("churn_probability")
    )


def listener_churn_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: dt.date = dt.date(2019, 1, 1),
) -> DataFrame:
    """Fit a logistic regression on the training split and return each listener's churn probability for ``month``.

    The report includes ROC AUC on the test split. If the training split is empty, no model is trained and
    every probability defaults to 0.5.
    """
    output = resolve_output_folder(spark, output, "churn")
    features = build_listener_features(read_raw(spark, data_dir, "activity_log"), month)
    features = materialize(
        features.withColumn("split", assign_split(F.col("user_id"))), "features"
    )
    train_df = features.filter(F.col("split") == "train")
    if train_df.isEmpty():
        scored = features.withColumn("churn_probability", F.lit(0.5))
    else:
        model = fit(train_df)
        model.write().overwrite().save(f"{output}/model")
        scored = predict(model, features)

    test_df = scored.filter(F.col("split") == "test").withColumn(
        "label", F.col("churned").cast("double")
    )
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability"
    ).evaluate(test_df)
    has_both_classes = F.min("label") < F.max("label")
    metrics = [
        F.count("*").alias("test_listeners"),
        F.count_if("churned").alias("churned"),
        F.when(has_both_classes, roc_auc).alias("roc_area"),
    ]
    save_report(test_df.agg(*metrics), output)
    return scored.select("user_id", "split", "churned", "churn_probability")
