"""Point and range lookups over the actuals fact table.

Each lookup is a filter and projection that Catalyst pushes into the
Parquet scan (``PushedFilters``); none shuffles except the distinct and
per-product aggregates, which pre-aggregate map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.config import DEFAULT_TENANT
from tempora.functions.dates import as_date
from tempora.operators.rollups import tenant_or_default

ACTUALS_COLUMNS = (
    "actual_id",
    "tenant_id",
    "product_id",
    "store_id",
    "date",
    "quantity_sold",
    "revenue",
    "is_promotion",
    "ingested_at",
)


def product_history(
    actuals: DataFrame, product_id: int, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """One product's rows between two dates (inclusive), all stores, in date order."""
    return (
        actuals.filter(
            (F.col("product_id") == F.lit(product_id))
            & F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))
        )
        .select("store_id", "date", "quantity_sold", "revenue", "is_promotion")
        .orderBy("date", "store_id")
    )


def actuals_between(actuals: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """All products' and stores' rows with a date in [start, end]."""
    return actuals.filter(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))).select(
        "product_id", "store_id", "date", "quantity_sold", "revenue", "is_promotion"
    )


def active_products(actuals: DataFrame, since: dt.date | str) -> DataFrame:
    """Distinct products with any row dated on or after ``since``."""
    return (
        actuals.filter(F.col("date") >= F.lit(as_date(since)))
        .select("product_id")
        .distinct()
        .orderBy("product_id")
    )


def series_extent(actuals: DataFrame) -> DataFrame:
    """First date, last date and row count per product, all stores together."""
    return actuals.groupBy("product_id").agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count(F.lit(1)).alias("row_count"),
    )


def for_tenant(df: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Scope a table to one tenant; rows without a tenant belong to 'default'."""
    if "tenant_id" not in df.columns:
        df = df.withColumn("tenant_id", F.lit(None).cast("string"))
    own = F.col("tenant_id") == F.lit(tenant)
    if tenant == DEFAULT_TENANT:
        own = own | F.col("tenant_id").isNull()
    return df.filter(own).withColumn("tenant_id", tenant_or_default())


def tenant_scope(actuals: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    return for_tenant(actuals, tenant).select(*ACTUALS_COLUMNS)


PRODUCT_HISTORY_SQL = """
SELECT store_id, date, quantity_sold, revenue, is_promotion FROM actuals
WHERE product_id = 999 AND date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
ORDER BY date, store_id
"""

ACTUALS_BETWEEN_SQL = """
SELECT product_id, store_id, date, quantity_sold, revenue, is_promotion FROM actuals
WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
"""

ACTIVE_PRODUCTS_SQL = """
SELECT DISTINCT product_id FROM actuals WHERE date >= DATE '2025-06-01' ORDER BY product_id
"""

SERIES_EXTENT_SQL = """
SELECT product_id, MIN(date) AS min_date, MAX(date) AS max_date, COUNT(*) AS row_count
FROM actuals GROUP BY product_id
"""

TENANT_SCOPE_SQL = """
SELECT actual_id, COALESCE(tenant_id, 'default') AS tenant_id, product_id, store_id, date,
       quantity_sold, revenue, is_promotion, ingested_at
FROM actuals WHERE COALESCE(tenant_id, 'default') = 'default'
"""
