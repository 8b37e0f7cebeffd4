"""Predict a visitor's length of stay from features known on arrival."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.analytics.visitors import stay_days
from starwright.datasets import read_raw
from starwright.functions.times import sas_date
from starwright.models.artifacts import save_report, assign_split
from starwright.operators.dedup import last_per_key
from starwright.operators.reshape import project, filter_not_null
from starwright.plans.travel.arrivals import as_int, record_id, with_integer_days
from starwright.scratch import resolve_output_folder, materialize

FEATURES = ("visa_type", "residence", "mode", "birth_decade", "arrival_month")
_NUM_HASH_FEATURES = 1 << 14


def build_visit_features(arrivals: DataFrame) -> DataFrame:
    """Build features from the latest version of each record. ``stay_days`` is null for open or negative stays."""
    dedup_order = ["file_path", "depdate", "arrdate"]
    records = arrivals.select(
        record_id().alias("cic_id"),
        *dedup_order,
        "visatype",
        "i94res",
        "i94mode",
        "biryear",
    )
    return project(
        last_per_key(
            filter_not_null(with_integer_days(records), "cic_id", "arrdate"),
            ["cic_id"],
            dedup_order,
        ),
        cic_id="cic_id",
        stay_days=F.when(stay_days() >= 0, stay_days()),
        visa_type="visatype",
        residence=as_int("i94res"),
        mode=as_int("i94mode"),
        birth_decade=F.floor(as_int("biryear") / 10),
        arrival_month=F.month(sas_date(F.col("arrdate"))),
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log stay length, which approximates the median of this long-tailed distribution.

    Categorical features are hashed, so missing or unseen values need no special handling. Visits with identical
    features are aggregated into one weighted row, so the cost per iteration doesn't grow with the number of visits.
    """
    agg_df = train_df.groupBy(*FEATURES).agg(
        F.avg(F.log1p("stay_days")).alias("label"), F.count("*").alias("visits")
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="features",
    )
    regression = LinearRegression(
        weightCol="visits",
        regParam=1e-3,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(materialize(agg_df, "cells"))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a non-negative ``predicted_days`` column for each visit."""
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(features).select(
        *features.columns, predicted_days.alias("predicted_days")
    )


def stay_length_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the length of stay for every visit, including ``open`` visits with no valid departure date.

    The report compares mean absolute error on the test split against a baseline that always predicts the median
    training stay. If the training split is empty, no model is fitted and every prediction is zero.
    """
    output = resolve_output_folder(spark, output, "stays")
    split = F.when(F.col("stay_days").isNull(), "open").otherwise(
        assign_split(F.col("cic_id"))
    )
    features = materialize(
        build_visit_features(read_raw(spark, data_dir, "arrivals")).withColumn(
            "split", split
        ),
        "features",
    )
    train_df = features.filter(F.col("split") == "train")
    median_stay = train_df.agg(F.percentile_approx("stay_days", 0.5)).first()[0]
    if median_stay is None:
        predictions = features.withColumn("predicted_days", F.lit(0.0))
    else:
        model = fit(train_df)
        model.write().overwrite().save(f"{output}/model")
        predictions = predict(model, features)

    metrics = project(
        predictions.filter(F.col("split") == "test"),
        test_visits=F.count("*"),
        model_error=F.avg(F.abs(F.col("stay_days") - F.col("predicted_days"))),
        baseline_error=F.avg(F.abs(F.col("stay_days") - F.lit(median_stay))),
    )
    save_report(metrics, output)
    return predictions.select("cic_id", "split", "stay_days", "predicted_days")
