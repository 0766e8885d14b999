"""Jobs over the model registry, stored forecasts, accuracy, drift and alert tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tempora.operators import registry
from tempora.session import new_run_dir
from tempora.sources.tables import read_table

AS_OF = dt.date(2025, 6, 30)


def latest_forecasts(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2025, 6, 1),
    end: dt.date = dt.date(2025, 7, 31),
    model_id: int | None = None,
) -> DataFrame:
    return registry.latest_forecasts(read_table(spark, data_dir, "forecasts"), start, end, model_id)


def mean_coverage(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return registry.mean_coverage(read_table(spark, data_dir, "forecast_accuracy"), as_of)


def accuracy_history(
    spark: SparkSession, data_dir: str, since: dt.date = dt.date(2024, 7, 1), limit: int = 90
) -> DataFrame:
    return registry.accuracy_history(read_table(spark, data_dir, "forecast_accuracy"), since, limit)


def latest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.latest_drift(read_table(spark, data_dir, "drift_metrics"))


def drifted_features(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    return registry.drifted_features(read_table(spark, data_dir, "drift_metrics"), model_id)


def active_alerts(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return registry.active_alerts(read_table(spark, data_dir, "alerts"), limit)


def list_models(spark: SparkSession, data_dir: str, limit: int = 20, offset: int = 40) -> DataFrame:
    return registry.list_models(read_table(spark, data_dir, "model_registry"), limit, offset)


def active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.active_model(read_table(spark, data_dir, "model_registry"))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.model_metrics(read_table(spark, data_dir, "model_registry"))


def acknowledge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed acknowledgements, write the updated alerts and the unknown acks."""
    alerts = read_table(spark, data_dir, "alerts")
    acks = read_table(spark, data_dir, "alert_acks")
    updated, unknown = registry.acknowledge_alerts(alerts, acks)
    run = new_run_dir(spark, "acknowledge_alerts")
    updated.write.mode("errorifexists").parquet(f"{run}/alerts")
    unknown.write.mode("errorifexists").parquet(f"{run}/unknown_acks")
    stored = spark.read.parquet(f"{run}/alerts")
    return stored.select("alert_id", "acknowledged", "acknowledged_by", "acknowledged_at")
