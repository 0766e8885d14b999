"""Grid-load jobs over the landed hourly readings and the area dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempora.operators import load as ops
from tempora.sources.load import GRID_AREAS_SCHEMA, normalize_load as _normalize, read_load_readings
from tempora.sources.tables import table_path


def clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize(read_load_readings(spark, table_path(data_dir, "load_readings")))


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(GRID_AREAS_SCHEMA).parquet(table_path(data_dir, "grid_areas"))


def normalize_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_load(spark, data_dir).select("timestamp", "region", "demand_mw")


def label_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.label_regions(clean_load(spark, data_dir), _areas(spark, data_dir))


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.load_totals(clean_load(spark, data_dir))


def load_by_region(spark: SparkSession, data_dir: str, regions: list[str] | None = None) -> DataFrame:
    load = clean_load(spark, data_dir)
    if regions is None:
        # The region list is the area dimension of the readings: one value per area.
        regions = sorted(r[0] for r in load.select("region").distinct().collect())
    return ops.load_by_region(load, regions)


def load_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.load_utilization(clean_load(spark, data_dir), _areas(spark, data_dir))


def recent_load(spark: SparkSession, data_dir: str, hours: int = 24, region: str | None = None) -> DataFrame:
    return ops.recent_load(clean_load(spark, data_dir), hours, region)


def forecast_load(spark: SparkSession, data_dir: str, hours: int = 24, confidence: float = 0.9) -> DataFrame:
    return ops.forecast_load(clean_load(spark, data_dir), hours, confidence)


def electricity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.electricity_summary(clean_load(spark, data_dir), _areas(spark, data_dir))
