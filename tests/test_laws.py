"""Held-out accuracy laws of the forecasting jobs on the sf0.01 tables."""

import statistics
import tempfile

from pyspark.sql import functions as F


def test_synthetic_sales_are_partitioning_independent(spark):
    from synthetic_sales import generate_sales

    a = generate_sales(spark, n_days=60, n_products=3, seed=7)
    b = generate_sales(spark, n_days=60, n_products=3, seed=7).repartition(5)
    assert a.count() == 180 and a.exceptAll(b).count() == 0
    promo = a.agg(F.avg(F.col("is_promotion").cast("double"))).first()[0]
    assert 0.0 < promo < 0.3
