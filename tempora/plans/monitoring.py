"""Drift monitoring jobs over the actuals table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.config import DriftConfig
from tempora.functions.dates import utc_timestamp_lit
from tempora.operators import drift
from tempora.operators import drift_history as history
from tempora.session import new_run_dir
from tempora.sources.tables import append_new, read_table

AS_OF = dt.date(2025, 6, 30)
MONITORED_MODEL_ID = 0


def _labeled(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    actuals = read_table(spark, data_dir, "actuals").select(
        "tenant_id", "product_id", "store_id", "date", "quantity_sold", "revenue", "is_promotion"
    )
    return drift.label_windows(actuals, as_of)


def drift_windows(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return drift.drift_windows(read_table(spark, data_dir, "actuals"), as_of)


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.numeric_drift(_labeled(spark, data_dir))


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.categorical_drift(_labeled(spark, data_dir))


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.psi_drift(_labeled(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.quality_profile(_labeled(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.drift_report(_labeled(spark, data_dir))


def _alert_rows(alerts: DataFrame, model_id: int, as_of: dt.date, created_at: Column) -> DataFrame:
    """Rows of the alerts table; the same check gives the same ids again."""
    return alerts.select(
        F.xxhash64(F.lit(model_id), F.lit(str(as_of)), "feature_name").alias("alert_id"),
        F.lit("default").alias("tenant_id"),
        F.lit(model_id).cast("long").alias("model_id"),
        "alert_type",
        "severity",
        "message",
        "metric_details",
        "acknowledged",
        created_at.alias("created_at"),
    )


def drift_alerts(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Alert rows for detected drift, appended to the alerts table in ``tables`` (by default the run's own)."""
    alerts = drift.drift_alerts(drift_report(spark, data_dir))
    tables = tables or new_run_dir(spark, "drift_alerts")
    new_rows = _alert_rows(alerts, MONITORED_MODEL_ID, AS_OF, F.current_timestamp())
    append_new(new_rows, f"{tables}/alerts", "alert_id")
    return alerts


def binned_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.binned_numeric_drift(_labeled(spark, data_dir))


def drift_check(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    model_id: int = MONITORED_MODEL_ID,
    cfg: DriftConfig = DriftConfig(),
    tables: str | None = None,
) -> DataFrame:
    """Test the monitored columns for drift; append drift rows and alerts to the tables in ``tables``.

    Each window must hold ``cfg.min_rows`` rows, otherwise the check stops
    and returns no rows.  Only per-feature summaries leave the executors.
    """
    labeled = _labeled(spark, data_dir, as_of).persist()
    sizes = {r["window"]: r["count"] for r in labeled.groupBy("window").count().collect()}
    schema = (
        "feature_name string, drift_method string, drift_score double, drift_threshold double, "
        "drift_detected boolean, alert_severity string"
    )
    if min(sizes.get("reference", 0), sizes.get("current", 0)) < cfg.min_rows:
        labeled.unpersist()
        return spark.createDataFrame([], schema)
    report = drift.drift_report(labeled, cfg)
    labeled.unpersist()
    checked_at = utc_timestamp_lit(dt.datetime.combine(as_of, dt.time()))
    tables = tables or new_run_dir(spark, "drift_check")
    new_drift = drift.drift_rows(report, model_id, as_of, checked_at, cfg).withColumn("created_at", checked_at)
    append_new(new_drift, f"{tables}/drift_metrics", "drift_id")
    new_alerts = _alert_rows(drift.drift_alerts(report, cfg), model_id, as_of, checked_at)
    append_new(new_alerts, f"{tables}/alerts", "alert_id")
    severity = F.when(F.col("drift_detected"), F.when(
        F.col("drift_score") > F.lit(cfg.high_severity_score), F.lit("HIGH")
    ).otherwise(F.lit("MEDIUM")))
    return report.withColumn("alert_severity", severity)


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far recent sales had drifted from the months before, for every day of the history.

    The daily summaries are kept in the run's folder; a check of a later day
    needs only the summaries of its own window.
    """
    tables = new_run_dir(spark, "drift_history")
    actuals = read_table(spark, data_dir, "actuals").select("date", *drift.NUMERIC_FEATURES)
    first, last = actuals.agg(F.min("date"), F.max("date")).first()
    history.daily_summaries(actuals).write.parquet(f"{tables}/days")
    windows = history.window_summaries(spark.read.parquet(f"{tables}/days"), first, last)
    windows.write.parquet(f"{tables}/windows")
    return history.drift_history(spark.read.parquet(f"{tables}/windows"))
