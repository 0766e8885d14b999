"""Unusual daily sales of a series, by the interquartile and the z-score rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.config import SERIES_KEYS

SALES_OUTLIERS_SQL = """
WITH stats AS (
  SELECT product_id, store_id,
         quantile_cont(quantity_sold::DOUBLE, 0.25) AS q1,
         quantile_cont(quantity_sold::DOUBLE, 0.75) AS q3,
         avg(quantity_sold::DOUBLE) AS mean,
         CASE WHEN count(*) > 1 THEN stddev_samp(quantity_sold::DOUBLE) END AS sd
  FROM actuals GROUP BY ALL
), scored AS (
  SELECT actual_id, a.product_id, a.store_id, date, quantity_sold,
         round(q1 - 1.5 * (q3 - q1), 5) AS lower_bound,
         round(q3 + 1.5 * (q3 - q1), 5) AS upper_bound,
         CASE WHEN sd > 0 THEN (quantity_sold::DOUBLE - mean) / sd END AS z_score
  FROM actuals a JOIN stats s ON a.product_id = s.product_id AND a.store_id = s.store_id
)
SELECT *, quantity_sold::DOUBLE < lower_bound OR quantity_sold::DOUBLE > upper_bound AS iqr_outlier,
       coalesce(abs(z_score) > 3, false) AS z_outlier
FROM scored WHERE iqr_outlier OR z_outlier
"""


def sales_outliers(actuals: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Rows outside 1.5 interquartile ranges of their series' quartiles, or over 3 deviations from its mean.

    Quantities have two decimals, so a bound has at most five; rounding to
    them makes a value that lies on a bound compare as equal to it.
    """
    y = F.col("quantity_sold").cast("double")
    stats = actuals.groupBy(*keys).agg(
        F.percentile(y, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
        F.avg(y).alias("_mean"),
        F.stddev_samp(y).alias("_sd"),
    )
    reach = F.lit(1.5) * (F.col("_q")[1] - F.col("_q")[0])
    return (
        actuals.join(stats, list(keys))
        .select(
            "actual_id",
            *keys,
            "date",
            "quantity_sold",
            F.round(F.col("_q")[0] - reach, 5).alias("lower_bound"),
            F.round(F.col("_q")[1] + reach, 5).alias("upper_bound"),
            F.when(F.col("_sd") > 0, (y - F.col("_mean")) / F.col("_sd")).alias("z_score"),
        )
        .withColumn("iqr_outlier", (y < F.col("lower_bound")) | (y > F.col("upper_bound")))
        .withColumn("z_outlier", F.coalesce(F.abs("z_score") > 3, F.lit(False)))
        .where("iqr_outlier OR z_outlier")
    )
