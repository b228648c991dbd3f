"""Forecast ``sync`` step failures and durations using a time-based train/test split.

Forecasts are rounded to a fixed precision so that they do not vary with floating-point
summation order.
"""

import math
import uuid

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.plans.models.regression import GroupedRegression
from changewarden.plans.models.sync_examples import FEATURES, build_sync_examples
from changewarden.plans.runs.statuses import FAILED, PASSED
from changewarden.sources.estate import Estate
from changewarden.storage.folders import Location
from changewarden.storage.scratch import materialize
from changewarden.storage.tables import Table, resolve_output_folder

TRAIN_BEFORE = "2025-04-14T00:00:00Z"

FAILURE_MODEL = GroupedRegression(
    family="binomial",
    feature_count=len(FEATURES),
    prior_labels=(0.0, 1.0),
    shrinkage={"developer": 3.0, "repo_id": 6.0},
)
DURATION_MODEL = GroupedRegression(
    family="gaussian",
    feature_count=len(FEATURES),
    prior_labels=(math.log1p(5_000), math.log1p(60_000)),
    shrinkage={"repo_id": 1.0},
)


def forecast_failures(changes: DataFrame, model_dir: str) -> DataFrame:
    """Add ``failure_probability`` to the output of ``with_features`` using a saved model."""
    scored = FAILURE_MODEL.predict(changes, Location(changes.sparkSession, model_dir))
    return scored.withColumn("failure_probability", F.round("prediction", 6))


def forecast_durations(changes: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_ms`` to the output of ``with_features`` using a saved model."""
    scored = DURATION_MODEL.predict(changes, Location(changes.sparkSession, model_dir))
    predicted_ms = F.round(F.expm1("prediction"), 1)
    return scored.withColumn("predicted_ms", F.greatest(predicted_ms, F.lit(0.1)))


def _load_labelled_examples(
    catalog: Estate, statuses: list[str], label: Column
) -> DataFrame:
    inputs = (
        catalog.table("runs"),
        catalog.balanced("input_files"),
        catalog.table("run_steps"),
    )
    examples = build_sync_examples(*inputs).filter(F.col("status").isin(statuses))
    return materialize(examples.withColumn("label", label))


def _new_model_folder(output: Location, name: str) -> Location:
    return output / f"{name}_models" / uuid.uuid4().hex


def _area_under_roc(forecasts: DataFrame) -> float | None:
    labelled = forecasts.withColumn("label", F.col("sync_failed").cast("double"))
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability"
    ).evaluate(labelled)


def predict_sync_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the sync failure probability for runs started at or after ``train_before``.

    Saves the model under ``sync_failure_models``, scores with the saved copy, and writes
    ``sync_failure_forecasts`` and ``sync_failure_quality``, which also records the model path.
    """
    output = resolve_output_folder(spark, output_dir)
    is_failed = F.col("status") == FAILED
    examples = _load_labelled_examples(
        Estate(spark, data_dir), [PASSED, FAILED], is_failed.cast("double")
    )
    is_train = F.col("started_at") < F.lit(train_before).cast("timestamp")
    model_folder = _new_model_folder(output, "sync_failure")
    FAILURE_MODEL.train(examples.filter(is_train), model_folder)

    forecasts = forecast_failures(examples.filter(~is_train), model_folder.path).select(
        "run_id", is_failed.alias("sync_failed"), "failure_probability"
    )
    forecasts = Table(output / "sync_failure_forecasts").replace(forecasts).read()
    prediction_error = F.col("failure_probability") - F.col("sync_failed").cast(
        "double"
    )
    metrics = forecasts.agg(
        F.lit(model_folder.path).alias("model"),
        F.count("*").alias("scored_runs"),
        F.lit(_area_under_roc(forecasts)).cast("double").alias("area_under_roc"),
        F.avg(prediction_error * prediction_error).alias("brier_score"),
    )
    Table(output / "sync_failure_quality").replace(metrics)
    return forecasts


def predict_sync_duration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the sync duration for runs started at or after ``train_before``.

    Saves the model under ``sync_duration_models``, scores with the saved copy, and writes
    ``sync_duration_forecasts`` and ``sync_duration_quality``, which compares the mean absolute
    error in log space with a baseline that always predicts the training median.
    """
    output = resolve_output_folder(spark, output_dir)
    label = F.log1p(F.greatest("duration_ms", F.lit(0)))
    examples = _load_labelled_examples(Estate(spark, data_dir), [PASSED], label)
    is_train = F.col("started_at") < F.lit(train_before).cast("timestamp")
    model_folder = _new_model_folder(output, "sync_duration")
    DURATION_MODEL.train(examples.filter(is_train), model_folder)

    forecasts = forecast_durations(
        examples.filter(~is_train), model_folder.path
    ).select("run_id", F.col("duration_ms").alias("actual_ms"), "predicted_ms")
    forecasts = Table(output / "sync_duration_forecasts").replace(forecasts).read()
    median = examples.filter(is_train).agg(F.percentile_approx("label", 0.5)).scalar()
    metrics = forecasts.withColumn("median", median).agg(
        F.lit(model_folder.path).alias("model"),
        F.count("*").alias("scored_runs"),
        F.avg(F.abs(F.log1p("predicted_ms") - F.log1p("actual_ms"))).alias("log_error"),
        F.avg(F.abs(F.col("median") - F.log1p("actual_ms"))).alias(
            "baseline_log_error"
        ),
    )
    Table(output / "sync_duration_quality").replace(metrics)
    return forecasts
