"""Demand of a series beside its peers', and forecasts of series that sell only now and then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.config import SERIES_KEYS
from tempora.operators.segments import label

KEYS = list(SERIES_KEYS)

CATEGORY_FEATURES_SQL_TEMPLATE = """
WITH clean AS ({clean}), labelled AS (
  SELECT c.product_id, c.store_id, c.date, c.quantity_sold AS q,
         coalesce(nullif(lower(trim(category)), ''), 'unknown') AS category,
         coalesce(nullif(lower(trim(region)), ''), 'unknown') AS region
  FROM clean c LEFT JOIN products ON c.product_id = products.product_id LEFT JOIN stores ON c.store_id = stores.store_id
), days AS (
  SELECT category, region, date, sum(q) AS g FROM labelled GROUP BY ALL
), earlier AS (
  SELECT category, region, date,
         sum(g) OVER (PARTITION BY category, region ORDER BY date RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS group_lag_1,
         avg(g) OVER (PARTITION BY category, region ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS group_mean_7d,
         sum(g) OVER (PARTITION BY category, region ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS group_28d
  FROM days
), own AS (
  SELECT *, coalesce(sum(q) OVER (PARTITION BY product_id, store_id ORDER BY date
      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS own_28d FROM labelled
)
SELECT product_id, store_id, date, category, region, group_lag_1, group_mean_7d,
       CASE WHEN group_28d > 0 THEN own_28d / group_28d END AS series_share_28d
FROM own JOIN earlier USING (category, region, date)
"""


def category_features(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Earlier demand of a series' category in its region, and the series' share of it.

    Demand is first summed per category, region and day, so the windows over
    a group hold one row a day however many series it has.
    """
    labelled = (
        sales.select(*KEYS, "date", "quantity_sold")
        .join(products.select(F.col("product_id").cast("int"), "category"), "product_id", "left")
        .join(stores.select(F.col("store_id").cast("int"), "region"), "store_id", "left")
        .withColumns({"category": label("category"), "region": label("region"), "_day": F.unix_date("date")})
    )
    group = ["category", "region"]

    def past(keys: list[str], first: int):
        return Window.partitionBy(*keys).orderBy("_day").rangeBetween(-first, -1)

    days = labelled.groupBy(*group, "_day").agg(F.sum("quantity_sold").alias("_g"))
    earlier = days.select(
        *group,
        "_day",
        F.sum("_g").over(past(group, 1)).alias("group_lag_1"),
        F.avg("_g").over(past(group, 7)).alias("group_mean_7d"),
        F.sum("_g").over(past(group, 28)).alias("_group_28d"),
    )
    own = F.coalesce(F.sum("quantity_sold").over(past(KEYS, 28)), F.lit(0.0))
    return labelled.withColumn("_own_28d", own).join(earlier, [*group, "_day"]).select(
        *KEYS,
        "date",
        *group,
        "group_lag_1",
        "group_mean_7d",
        F.when(F.col("_group_28d") > 0, F.col("_own_28d") / F.col("_group_28d")).alias("series_share_28d"),
    )


def intermittent_forecast(sales: DataFrame, alpha: float = 0.1, min_interval: float = 1.32) -> DataFrame:
    """Croston's forecast of series that sell on fewer than one day in ``min_interval``.

    Demand size and interval are smoothed over the days with sales.  The
    smoothed value is a weighted sum: the k-th last of n sales weighs
    alpha (1 - alpha)^(k - 1), the first one (1 - alpha)^(n - 1).
    """
    series = Window.partitionBy(*KEYS)
    known = sales.filter(F.col("quantity_sold").isNotNull()).select(*KEYS, "date", F.col("quantity_sold").alias("y"))
    numbered = known.withColumns(
        {
            "_t": F.row_number().over(series.orderBy("date")),
            "_rows": F.count(F.lit(1)).over(series),
            "last_date": F.max("date").over(series),
        }
    )
    sold = numbered.filter("y > 0").withColumns(
        {
            "_gap": F.col("_t") - F.lag("_t", 1, 0).over(series.orderBy("date")),
            "_k": F.row_number().over(series.orderBy("date")),
            "_n": F.count(F.lit(1)).over(series),
        }
    )
    weight = F.pow(F.lit(1 - alpha), F.col("_n") - F.col("_k")) * F.when(F.col("_k") == 1, 1.0).otherwise(alpha)
    return sold.groupBy(*KEYS, "last_date").agg(
        (F.max("_rows") / F.max("_n")).alias("adi"),
        F.sum(weight * F.col("y")).alias("demand_size"),
        F.sum(weight * F.col("_gap")).alias("demand_interval"),
        F.max("_n").alias("_n"),
    ).filter((F.col("adi") > F.lit(min_interval)) & (F.col("_n") >= 2)).drop("_n").withColumn(
        "predicted", F.col("demand_size") / F.col("demand_interval")
    )
