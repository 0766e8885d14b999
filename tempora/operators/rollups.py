"""Time-bucketed sales rollups and the dashboard queries that read them.

A rollup is one row per (bucket, tenant, product, store) with the summed
quantity and revenue, the mean row quantity and the row count.  Buckets are
the day itself, a 7-day bucket aligned to Monday 2000-01-03, or a fixed
30-day bucket counted from the same origin (not calendar months).

At scale the aggregation is a map-side partial aggregate followed by one
shuffle on the bucket key; dashboard queries filter on ``date`` before the
aggregate so the Parquet scan prunes row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.config import DEFAULT_TENANT
from tempora.functions.dates import as_date, bucket_start

GRAIN_DAYS = {"day": 1, "week": 7, "month": 30}

ROLLUP_KEYS = ("bucket", "tenant_id", "product_id", "store_id")


def tenant_or_default(col: str | Column = "tenant_id") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(DEFAULT_TENANT))


def rollup(actuals: DataFrame, grain: str = "day") -> DataFrame:
    """Aggregate actuals into ``grain`` buckets per tenant, product and store."""
    days = GRAIN_DAYS[grain]
    return (
        actuals.select(
            bucket_start(F.col("date"), days).alias("bucket"),
            tenant_or_default().alias("tenant_id"),
            "product_id",
            "store_id",
            "quantity_sold",
            "revenue",
        )
        .groupBy(*ROLLUP_KEYS)
        .agg(
            F.sum("quantity_sold").alias("total_qty"),
            F.sum("revenue").alias("total_revenue"),
            # Exact decimal sum over the count: avg(decimal) would round the mean
            # to six decimals before it becomes a double.
            F.try_divide(F.sum("quantity_sold").cast("double"), F.count("quantity_sold")).alias("avg_qty"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
    )


def daily_rollup(actuals: DataFrame) -> DataFrame:
    return rollup(actuals, "day")


def weekly_rollup(actuals: DataFrame) -> DataFrame:
    return rollup(actuals, "week")


def monthly_rollup(actuals: DataFrame) -> DataFrame:
    return rollup(actuals, "month")


def _bucket_window(actuals: DataFrame, grain: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose ``grain`` bucket starts within [start, end].

    A bucket starting at or after ``start`` only holds dates >= start, and one
    starting at or before ``end`` only holds dates < end + bucket length, so
    the date predicate below is implied and lets the scan skip row groups.
    """
    days = GRAIN_DAYS[grain]
    return actuals.filter(
        (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end + dt.timedelta(days=days - 1)))
    )


def kpi_summary(actuals: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Headline figures over daily rollup rows of the last ``days`` + 1 dates."""
    if not 1 <= days <= 730:
        raise ValueError("days must be within 1..730")
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    rows = daily_rollup(_bucket_window(actuals, "day", start, end)).filter(
        F.col("bucket").between(F.lit(start), F.lit(end))
    )
    return rows.agg(
        F.coalesce(F.sum("total_qty"), F.lit(0).cast("decimal(32,2)")).alias("total_quantity"),
        F.coalesce(F.sum("total_revenue"), F.lit(0).cast("decimal(34,2)")).alias("total_revenue"),
        F.coalesce(F.avg("avg_qty"), F.lit(0.0)).alias("avg_daily_qty"),
        F.countDistinct("product_id").alias("active_products"),
    )


def rollup_grain_for(days: int) -> str:
    """The coarsest rollup that still gives a useful trend for a range."""
    if days <= 60:
        return "day"
    if days <= 365:
        return "week"
    return "month"


def sales_trend(actuals: DataFrame, as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Per-bucket totals over the last ``days`` from the rollup suited to the range."""
    if not 7 <= days <= 730:
        raise ValueError("days must be within 7..730")
    grain = rollup_grain_for(days)
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    rows = rollup(_bucket_window(actuals, grain, start, end), grain).filter(
        F.col("bucket").between(F.lit(start), F.lit(end))
    )
    return rows.groupBy("bucket").agg(
        F.sum("total_qty").alias("total_qty"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("avg_qty").alias("avg_qty"),
    )


def top_products(actuals: DataFrame, as_of: dt.date | str, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue over the last ``days``.

    NULL revenue ranks last; ties go to the smaller product id.  The limit is
    planned as a top-k (TakeOrderedAndProject), so no full sort happens.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    # Summing the daily rollup's sums equals summing the rows directly, so the
    # rows are aggregated straight to products: one shuffle of per-product
    # partial sums instead of a shuffle of every (day, store, product) bucket.
    rows = actuals.filter(F.col("date").between(F.lit(start), F.lit(end)))
    per_product = rows.groupBy("product_id").agg(
        F.sum("quantity_sold").cast("decimal(32,2)").alias("total_qty"),
        F.sum("revenue").cast("decimal(34,2)").alias("total_revenue"),
    )
    top = per_product.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    # k rows at most: numbering them needs no shuffle of the table.
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()))
        .cast("int")
        .alias("rank"),
        "product_id",
        "total_qty",
        "total_revenue",
    )


RESAMPLE_STEPS = {"day": "1 day", "week": "1 week", "month": "1 month"}


def period_start(date: Column, granularity: str) -> Column:
    """Calendar period of a date: the day, the Monday-start week or the month."""
    if granularity == "day":
        return date
    if granularity == "week":
        return F.date_trunc("week", date).cast("date")
    if granularity == "month":
        return F.trunc(date, "month")
    raise ValueError("granularity must be day, week or month")


def resample(
    df: DataFrame,
    granularity: str = "week",
    value: str = "quantity_sold",
    keys: tuple[str, ...] = ("tenant_id", "product_id", "store_id"),
) -> DataFrame:
    """Sum each series into calendar periods, with 0 for periods without rows.

    Every period from a series' first to its last appears.  The empty periods
    come from a per-series grid (bounded by the time span) that is unioned
    with the period sums and folded in one aggregate, so no join is needed.
    """
    rows = df.withColumn("tenant_id", tenant_or_default()) if "tenant_id" in keys else df
    rows = rows.select(*keys, period_start(F.col("date"), granularity).alias("period"), F.col(value).alias("_v"))
    sums = rows.groupBy(*keys, "period").agg(F.sum("_v").alias("quantity"))
    step = F.expr(f"INTERVAL {RESAMPLE_STEPS[granularity]}")
    grid = (
        sums.groupBy(*keys)
        .agg(F.min("period").alias("_first"), F.max("period").alias("_last"))
        .select(*keys, F.explode(F.sequence("_first", "_last", step)).alias("period"))
        .withColumn("quantity", F.lit(0).cast(sums.schema["quantity"].dataType))
    )
    total = F.sum("quantity").cast(sums.schema["quantity"].dataType)
    return sums.unionByName(grid).groupBy(*keys, "period").agg(total.alias("quantity"))


RESAMPLE_WEEK_SQL = """
WITH s AS (SELECT COALESCE(tenant_id, 'default') AS tenant_id, product_id, store_id,
                  CAST(date_trunc('week', date) AS DATE) AS period, SUM(quantity_sold) AS quantity
           FROM actuals GROUP BY ALL),
b AS (SELECT tenant_id, product_id, store_id, MIN(period) AS lo, MAX(period) AS hi FROM s GROUP BY ALL),
g AS (SELECT tenant_id, product_id, store_id, CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 WEEK)) AS DATE) AS period
      FROM b)
SELECT g.tenant_id, g.product_id, g.store_id, g.period, CAST(COALESCE(s.quantity, 0) AS DECIMAL(22,2)) AS quantity
FROM g LEFT JOIN s USING (tenant_id, product_id, store_id, period)
"""


def refresh_rollup(
    rollup_table: DataFrame, actuals: DataFrame, changed: DataFrame, grain: str = "week"
) -> DataFrame:
    """Recompute only the buckets touched by ``changed`` actuals rows.

    ``changed`` holds actuals rows (any age).  Their (bucket, tenant, product,
    store) keys are the touched buckets; those are rebuilt from all actuals,
    every other stored rollup row is kept as it is.
    """
    days = GRAIN_DAYS[grain]
    touched = changed.select(
        bucket_start(F.col("date"), days).alias("bucket"),
        tenant_or_default().alias("tenant_id"),
        "product_id",
        "store_id",
    ).distinct()
    keyed = actuals.withColumn("bucket", bucket_start(F.col("date"), days)).withColumn(
        "tenant_id", tenant_or_default()
    )
    affected = keyed.join(touched, list(ROLLUP_KEYS), "left_semi").drop("bucket")
    rebuilt = rollup(affected, grain)
    kept = rollup_table.join(touched, list(ROLLUP_KEYS), "left_anti")
    return kept.unionByName(rebuilt)


DAILY_ROLLUP_SQL = """
SELECT date AS bucket, COALESCE(tenant_id, 'default') AS tenant_id, product_id, store_id,
       SUM(quantity_sold) AS total_qty, SUM(revenue) AS total_revenue,
       AVG(quantity_sold)::DOUBLE AS avg_qty, COUNT(*) AS transaction_count
FROM actuals GROUP BY ALL
"""

WEEKLY_ROLLUP_SQL = """
SELECT (date - CAST(((date - DATE '2000-01-03') % 7 + 7) % 7 AS INTEGER))::DATE AS bucket,
       COALESCE(tenant_id, 'default') AS tenant_id, product_id, store_id,
       SUM(quantity_sold) AS total_qty, SUM(revenue) AS total_revenue,
       AVG(quantity_sold)::DOUBLE AS avg_qty, COUNT(*) AS transaction_count
FROM actuals GROUP BY ALL
"""

MONTHLY_ROLLUP_SQL = """
SELECT (date - CAST(((date - DATE '2000-01-03') % 30 + 30) % 30 AS INTEGER))::DATE AS bucket,
       COALESCE(tenant_id, 'default') AS tenant_id, product_id, store_id,
       SUM(quantity_sold) AS total_qty, SUM(revenue) AS total_revenue,
       AVG(quantity_sold)::DOUBLE AS avg_qty, COUNT(*) AS transaction_count
FROM actuals GROUP BY ALL
"""

KPI_SUMMARY_SQL = f"""
WITH r AS ({DAILY_ROLLUP_SQL})
SELECT COALESCE(SUM(total_qty), 0)::DECIMAL(32,2) AS total_quantity,
       COALESCE(SUM(total_revenue), 0)::DECIMAL(34,2) AS total_revenue,
       COALESCE(AVG(avg_qty), 0)::DOUBLE AS avg_daily_qty,
       COUNT(DISTINCT product_id) AS active_products
FROM r WHERE bucket BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'
"""

SALES_TREND_SQL = f"""
WITH r AS ({WEEKLY_ROLLUP_SQL})
SELECT bucket, SUM(total_qty)::DECIMAL(32,2) AS total_qty, SUM(total_revenue)::DECIMAL(34,2) AS total_revenue,
       AVG(avg_qty) AS avg_qty
FROM r WHERE bucket BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY bucket
"""

TOP_PRODUCTS_SQL = f"""
WITH r AS ({DAILY_ROLLUP_SQL}),
p AS (SELECT product_id, SUM(total_qty)::DECIMAL(32,2) AS total_qty,
             SUM(total_revenue)::DECIMAL(34,2) AS total_revenue
      FROM r WHERE bucket BETWEEN DATE '2025-05-31' AND DATE '2025-06-30' GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, total_qty, total_revenue
FROM p ORDER BY total_revenue DESC NULLS LAST, product_id LIMIT 10
"""
