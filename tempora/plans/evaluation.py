"""Jobs that score stored forecasts against actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import utc_timestamp_lit
from tempora.operators import evaluation, forecasts, intervals, segments
from tempora.session import new_run_dir
from tempora.sources.tables import read_table

AS_OF = dt.date(2025, 6, 30)


def _pairs(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    return forecasts.forecast_vs_actual(
        read_table(spark, data_dir, "forecasts"), read_table(spark, data_dir, "actuals"), as_of, days
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    return _pairs(spark, data_dir, as_of, days)


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _pairs(spark, data_dir)
    return evaluation.accuracy_report(
        pairs, ["model_id"], ["target_date", "product_id", "store_id", "forecast_id"]
    ).select(
        "model_id", "n_samples", "mae", "rmse", "mape", "smape", "wmape", "wape", "mase", "mpe", "r2", "coverage"
    )


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.quality_gates(accuracy_report(spark, data_dir))


def evaluate_forecasts(spark: SparkSession, data_dir: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Score stored forecasts per model, series and month; append the snapshots."""
    snapshots = evaluation.monthly_snapshots(_pairs(spark, data_dir))
    run = new_run_dir(spark, "evaluate_forecasts")
    snapshots.write.parquet(f"{run}/snapshots")
    stored = spark.read.parquet(f"{run}/snapshots")
    created = utc_timestamp_lit(run_at) if run_at else F.current_timestamp()
    table = evaluation.append_snapshots(read_table(spark, data_dir, "forecast_accuracy"), stored, created)
    table.write.parquet(f"{run}/forecast_accuracy")
    return stored


def segment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where stored forecasts underperform, by product category, store region and month."""
    tables = (read_table(spark, data_dir, name) for name in ("forecasts", "actuals", "products", "stores"))
    return segments.segment_accuracy(*tables)


def calibrated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals from each model's own earlier errors; the run's ``coverage`` tells how they held."""
    run = new_run_dir(spark, "calibrated_intervals")
    rows = intervals.calibrated_intervals(read_table(spark, data_dir, "forecasts"), read_table(spark, data_dir, "actuals"))
    rows.write.parquet(f"{run}/intervals")
    stored = spark.read.parquet(f"{run}/intervals")
    intervals.interval_coverage(stored).write.parquet(f"{run}/coverage")
    return stored.drop("actual")
