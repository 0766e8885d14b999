"""Dashboard jobs over the actuals fact table: rollups, KPIs, trends and lookups.

Each job takes the Spark session and the folder of landed tables and returns
a lazy DataFrame.  Defaults are the dashboard's defaults, with ``as_of``
standing in for the wall clock so that results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tempora.operators import lookups, rollups
from tempora.sources.tables import read_table

AS_OF = dt.date(2025, 6, 30)


def _actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "actuals")


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_rollup(_actuals(spark, data_dir))


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.weekly_rollup(_actuals(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.monthly_rollup(_actuals(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    return rollups.kpi_summary(_actuals(spark, data_dir), as_of, days)


def sales_trend(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    return rollups.sales_trend(_actuals(spark, data_dir), as_of, days)


def top_products(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = 30, k: int = 10
) -> DataFrame:
    return rollups.top_products(_actuals(spark, data_dir), as_of, days, k)


def active_products(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    return lookups.active_products(_actuals(spark, data_dir), since)


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.series_extent(_actuals(spark, data_dir))


def product_history(
    spark: SparkSession,
    data_dir: str,
    product_id: int = 999,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = AS_OF,
) -> DataFrame:
    return lookups.product_history(_actuals(spark, data_dir), product_id, start, end)


def actuals_between(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 4, 1), end: dt.date = AS_OF
) -> DataFrame:
    return lookups.actuals_between(_actuals(spark, data_dir), start, end)


def resample_series(spark: SparkSession, data_dir: str, granularity: str = "week") -> DataFrame:
    """Weekly (or daily, monthly) quantity per series with empty periods as 0."""
    return rollups.resample(_actuals(spark, data_dir), granularity)


def tenant_scope(spark: SparkSession, data_dir: str, tenant: str = "default") -> DataFrame:
    return lookups.tenant_scope(_actuals(spark, data_dir), tenant)
