"""Forecast intervals sized by the errors a model has really made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_KEY = ["model_id", "product_id", "store_id", "forecast_date", "target_date"]
ERROR_GROUP = ["model_id", "product_id", "store_id", "week"]

CALIBRATED_INTERVALS_SQL = """
WITH f AS (
  SELECT *, target_date - forecast_date AS step FROM forecasts
  QUALIFY row_number() OVER (PARTITION BY model_id, product_id, store_id, forecast_date, target_date ORDER BY forecast_id DESC) = 1
), a AS (SELECT product_id, store_id, date, sum(quantity_sold) AS q FROM actuals GROUP BY ALL),
r AS (
  SELECT f.model_id, f.product_id, f.store_id, f.forecast_date, f.target_date, f.predicted_qty,
         (f.step - 1) // 7 AS week, abs(f.predicted_qty - a.q) AS error
  FROM f LEFT JOIN a ON a.product_id = f.product_id AND a.store_id = f.store_id AND a.date = f.target_date
  WHERE f.step >= 1
), e AS (
  SELECT r.model_id, r.product_id, r.store_id, r.forecast_date, r.week, count(p.error) AS n, list_sort(list(p.error) FILTER (p.error IS NOT NULL)) AS errors
  FROM (SELECT DISTINCT model_id, product_id, store_id, forecast_date, week FROM r) r
  LEFT JOIN r p ON p.model_id = r.model_id AND p.product_id = r.product_id AND p.store_id = r.store_id
    AND p.week = r.week AND p.target_date < r.forecast_date
  GROUP BY ALL
), h AS (
  SELECT *, CASE WHEN (95 * (n + 1) + 99) // 100 <= n THEN errors[(95 * (n + 1) + 99) // 100] END AS half FROM e
)
SELECT r.model_id, r.product_id, r.store_id, r.forecast_date, r.target_date, r.predicted_qty, h.n AS n_errors,
       CAST(h.half AS DECIMAL(24, 2)) AS half_width,
       CAST(r.predicted_qty - h.half AS DECIMAL(25, 2)) AS lower_bound,
       CAST(r.predicted_qty + h.half AS DECIMAL(25, 2)) AS upper_bound
FROM r JOIN h USING (model_id, product_id, store_id, forecast_date, week)
"""


def calibrated_intervals(forecasts: DataFrame, actuals: DataFrame, percent: int = 95) -> DataFrame:
    """Give each forecast the interval that held ``percent`` of its model's earlier errors on the series.

    Only errors known on the forecast's date count, made as many weeks ahead.
    With n of them the half width is the k-th smallest, k = percent * (n + 1)
    rounded up; it is NULL while there are too few.  Where a forecast is stored
    twice the newest row counts.  ``actual`` is what was sold, if known.
    """
    newest = Window.partitionBy(*FORECAST_KEY).orderBy(F.col("forecast_id").desc())
    step = F.datediff("target_date", "forecast_date")
    rows = (
        forecasts.where(step >= 1)
        .withColumn("_r", F.row_number().over(newest))
        .where("_r = 1")
        .select(*FORECAST_KEY, "predicted_qty", F.floor((step - 1) / 7).cast("int").alias("week"))
    )
    sold = actuals.groupBy("product_id", "store_id", F.col("date").alias("target_date")).agg(F.sum("quantity_sold").alias("actual"))
    rows = rows.join(sold, ["product_id", "store_id", "target_date"], "left")
    # The forecasts of one model, series and week ahead are bounded by the time span: at most a few per day.
    error = F.when(F.col("actual").isNotNull(), F.abs(F.col("predicted_qty") - F.col("actual")))
    day = F.datediff(F.col("target_date"), F.lit("1970-01-01").cast("date"))
    made = Window.partitionBy(*ERROR_GROUP).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    # A row of its own stands for each origin, so that one window finds the errors known by then.
    origins = rows.select(*ERROR_GROUP, "forecast_date").distinct()
    known = (
        rows.select(*ERROR_GROUP, day.alias("day"), error.alias("error"), F.lit(None).cast("date").alias("forecast_date"))
        .where("error IS NOT NULL")
        .unionByName(
            origins.withColumn("day", F.datediff("forecast_date", F.lit("1970-01-01").cast("date"))).withColumn("error", F.lit(None).cast("decimal(24,2)"))
        )
        .withColumn("errors", F.collect_list("error").over(made))
        .where("forecast_date IS NOT NULL")
    )
    n = F.size("errors")
    k = F.ceil((n + 1) * F.lit(percent) / 100).cast("int")
    half = F.when(k <= n, F.element_at(F.array_sort("errors"), F.least(k, F.greatest(n, F.lit(1)))))
    known = known.select(*ERROR_GROUP, "forecast_date", n.cast("long").alias("n_errors"), half.cast("decimal(24,2)").alias("half_width"))
    p, width = F.col("predicted_qty"), F.col("half_width")
    return rows.join(known, [*ERROR_GROUP, "forecast_date"]).select(
        *FORECAST_KEY,
        "predicted_qty",
        "n_errors",
        "half_width",
        (p - width).cast("decimal(25,2)").alias("lower_bound"),
        (p + width).cast("decimal(25,2)").alias("upper_bound"),
        "actual",
    )


def interval_coverage(intervals: DataFrame) -> DataFrame:
    """Share of actuals inside the bounds, per model, over forecasts that have both."""
    inside = F.col("actual").between(F.col("lower_bound"), F.col("upper_bound")).cast("double")
    known = intervals.where("actual IS NOT NULL AND half_width IS NOT NULL")
    return known.groupBy("model_id").agg(F.count("*").alias("n_forecasts"), F.avg(inside).alias("coverage"))
