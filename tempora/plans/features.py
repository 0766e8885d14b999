"""Feature, split and baseline-forecast jobs over the landed daily sales file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempora.config import SERIES_KEYS
from tempora.operators import features as feat
from tempora.operators import forecasts as fc
from tempora.operators import outliers, splits
from tempora.session import new_run_dir
from tempora.sources.sales import load_sales_history as _load
from tempora.sources.tables import read_table, table_path


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of the landed sales file (lazy, not written)."""
    clean, _ = _load(spark, table_path(data_dir, "sales_history"))
    return clean


def load_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed sales file; write the clean table and the quarantine."""
    return load_sales_files(spark, table_path(data_dir, "sales_history"))


def load_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Validate the Parquet or CSV sales files at ``path``; write the clean table and the quarantine."""
    clean, quarantine = _load(spark, path)
    run = new_run_dir(spark, "load_sales_history")
    # Rows arrive partitioned by series; sorting each file by series and date
    # gives tight Parquet statistics for later series and date filters.
    clean.sortWithinPartitions("product_id", "store_id", "date").write.parquet(f"{run}/clean")
    quarantine.write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/clean").select(
        "product_id", "store_id", "date", "quantity_sold", "revenue", "is_promotion",
        "temperature", "precipitation", "humidity", "wind_speed",
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.lag_features(clean_sales(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_features(clean_sales(spark, data_dir))


def intermittency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.intermittency_features(clean_sales(spark, data_dir))


def temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.temperature_range(clean_sales(spark, data_dir))


def precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.precipitation_totals(clean_sales(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.calendar_features(clean_sales(spark, data_dir))


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.cyclical_features(clean_sales(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.degree_days(clean_sales(spark, data_dir))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.training_matrix(clean_sales(spark, data_dir))


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.scoring_matrix(clean_sales(spark, data_dir))


def sequence_windows(spark: SparkSession, data_dir: str, length: int = 60) -> DataFrame:
    return feat.sequence_windows(training_matrix(spark, data_dir), length)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete per-series feature table, and return its keys, target and main features."""
    clean = clean_sales(spark, data_dir)
    names = feat.feature_names(weather=feat.present_weather(clean))
    table = feat.all_features(clean)
    complete = table.filter(feat._complete(names + ["target"]))
    run = new_run_dir(spark, "build_feature_table")
    complete.write.parquet(f"{run}/features")
    return spark.read.parquet(f"{run}/features").select(
        *SERIES_KEYS,
        "date",
        "target",
        "lag_1",
        "lag_365",
        "rolling_30d_std",
        "adi_30d",
        "hdd",
        "precip_30d_cum",
        "date_ordinal",
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.time_split(training_matrix(spark, data_dir)).select(
        *SERIES_KEYS, "date", "position", "split"
    )


def trainable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_sales(spark, data_dir)
    names = feat.feature_names(weather=feat.present_weather(clean))
    rows = feat.all_features(clean).withColumn("_complete", feat._complete(names + ["target"]))
    return splits.trainable_series(rows)


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth / erratic / intermittent / lumpy class of every series, for choosing a model per series."""
    return splits.demand_patterns(clean_sales(spark, data_dir))


def backtest_folds(spark: SparkSession, data_dir: str, folds: int = 5, horizon: int = 28) -> DataFrame:
    return splits.backtest_folds(clean_sales(spark, data_dir), folds, horizon)


def backtest_naive(spark: SparkSession, data_dir: str, folds: int = 5, horizon: int = 28) -> DataFrame:
    return fc.backtest_naive(clean_sales(spark, data_dir), folds, horizon)


def correlated_features(spark: SparkSession, data_dir: str, limit: float = 0.95) -> DataFrame:
    clean = clean_sales(spark, data_dir)
    names = feat.feature_names(weather=feat.present_weather(clean))
    # The correlation makes several passes; read the matrix from one written copy.
    path = f"{new_run_dir(spark, 'correlated_features')}/matrix"
    feat.training_matrix(clean).select("features").write.parquet(path)
    found = feat.correlated_pairs(spark.read.parquet(path), names, limit)
    return spark.createDataFrame(found, "feature_name string, partner string, r double")


def naive_forecast(spark: SparkSession, data_dir: str, horizon: int = 28, season: int = 7) -> DataFrame:
    return fc.naive_forecast(clean_sales(spark, data_dir), horizon, season)


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_bands(naive_forecast(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_summary(naive_forecast(spark, data_dir))


def order_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return fc.order_forecast(naive_forecast(spark, data_dir), days)


def hourly_price_forecast(spark: SparkSession, data_dir: str, hours: int = 48) -> DataFrame:
    return fc.hourly_price_forecast(naive_forecast(spark, data_dir), hours)


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual daily sales in the actuals, to look at before training."""
    return outliers.sales_outliers(read_table(spark, data_dir, "actuals"))
