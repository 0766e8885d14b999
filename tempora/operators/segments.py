"""Forecast accuracy and the cost of errors by product category, store region and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.config import SERIES_KEYS

SEGMENT_ACCURACY_SQL = """
WITH daily AS (
  SELECT product_id, store_id, date, sum(quantity_sold)::DOUBLE AS a FROM actuals GROUP BY ALL
), pairs AS (
  SELECT coalesce(nullif(lower(trim(category)), ''), 'unknown') AS category,
         coalesce(nullif(lower(trim(region)), ''), 'unknown') AS region,
         date_trunc('month', target_date)::DATE AS month, a, predicted_qty::DOUBLE AS p,
         holding_cost::DOUBLE AS cost, (unit_price - unit_cost)::DOUBLE AS margin
  FROM forecasts f
  JOIN daily d ON f.product_id = d.product_id AND f.store_id = d.store_id AND f.target_date = d.date
  LEFT JOIN products ON f.product_id = products.product_id LEFT JOIN stores ON f.store_id = stores.store_id
), segments AS (
  SELECT category, region, month, count(*) AS n_pairs,
         sum(abs(a - p)) / nullif(sum(abs(a)), 0) AS wape,
         100 * avg(abs(a - p) / abs(a)) FILTER (a <> 0) AS mape,
         100 * avg((a - p) / a) FILTER (a <> 0) AS mpe,
         coalesce(sum(greatest(p - a, 0) * cost), 0) AS over_cost,
         coalesce(sum(greatest(a - p, 0) * margin), 0) AS lost_margin
  FROM pairs GROUP BY category, region, month
)
SELECT *, coalesce(mape > min(mape) OVER (PARTITION BY month) + 10, false) AS investigate FROM segments
"""


def label(name: str) -> Column:
    text = F.lower(F.trim(name))
    return F.when(text != "", text).otherwise("unknown")


def segment_accuracy(forecasts: DataFrame, actuals: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per category, region and month of the forecast days that have an actual.

    ``over_cost`` prices unsold units at their holding cost, ``lost_margin``
    unmet demand at its margin.  ``investigate`` marks segments whose error is
    more than ten points above the month's best.
    """
    keys = list(SERIES_KEYS)
    daily = actuals.groupBy(*keys, F.col("date").alias("target_date")).agg(
        F.sum("quantity_sold").cast("double").alias("a")
    )
    costs = products.select(
        "product_id",
        label("category").alias("category"),
        F.col("holding_cost").cast("double").alias("cost"),
        (F.col("unit_price") - F.col("unit_cost")).cast("double").alias("margin"),
    )
    pairs = (
        forecasts.select(*keys, "target_date", F.col("predicted_qty").cast("double").alias("p"))
        .join(daily, [*keys, "target_date"])
        .join(costs, "product_id", "left")
        .join(stores.select("store_id", label("region").alias("region")), "store_id", "left")
        .fillna("unknown", ["category", "region"])
    )
    a, p = F.col("a"), F.col("p")
    total, zero = F.sum(F.abs(a)), F.lit(0.0)
    segments = pairs.groupBy("category", "region", F.trunc("target_date", "month").alias("month")).agg(
        F.count("*").alias("n_pairs"),
        F.when(total != 0, F.sum(F.abs(a - p)) / total).alias("wape"),
        (100 * F.avg(F.when(a != 0, F.abs(a - p) / F.abs(a)))).alias("mape"),
        (100 * F.avg(F.when(a != 0, (a - p) / a))).alias("mpe"),
        F.coalesce(F.sum(F.greatest(p - a, zero) * F.col("cost")), zero).alias("over_cost"),
        F.coalesce(F.sum(F.greatest(a - p, zero) * F.col("margin")), zero).alias("lost_margin"),
    )
    best = F.min("mape").over(Window.partitionBy("month"))
    return segments.withColumn("investigate", F.coalesce(F.col("mape") > best + 10, F.lit(False)))
