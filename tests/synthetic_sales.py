"""Synthetic daily sales with a known signal, generated as a distributed table.

demand = base_p * (1 + trend * i) * (1 + 0.3 sin(2 pi i / 7)) * (1 + 0.15 sin(2 pi i / 365))
         * lognormal(0, noise_std),
with base_p = base_demand * (0.5 + u_p), day index i = 0..n_days-1 ending at ``as_of``, unit
price uniform in 10-15, 10% promotion days; quantity rounded to 1 decimal, revenue to 2.

Every random number is a function of (seed, product, day, purpose) through ``xxhash64``, so
the table does not depend on how Spark partitions the work and any slice of it can be
regenerated on its own.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MANTISSA = 2**53


def _uniform(seed: int, *parts: Column | str) -> Column:
    """A uniform number in (0, 1) from a hash of the seed and ``parts``."""
    h = F.xxhash64(F.lit(seed), *[F.lit(p) if isinstance(p, str) else p for p in parts])
    bits = F.pmod(h, F.lit(_MANTISSA))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))


def generate_sales(
    spark: SparkSession,
    n_days: int = 730,
    n_products: int = 1,
    seed: int = 42,
    as_of: dt.date = dt.date(2025, 6, 30),
    base_demand: float = 200.0,
    trend: float = 0.02,
    noise_std: float = 0.15,
) -> DataFrame:
    """Daily rows (date, product_id, quantity_sold, revenue, is_promotion)."""
    ids = spark.range(0, n_days * n_products)
    product = (F.col("id") / F.lit(n_days)).cast("long") + F.lit(1)
    day = F.col("id") % F.lit(n_days)
    rows = ids.select(product.cast("int").alias("product_id"), day.cast("int").alias("i"))
    p, i = F.col("product_id"), F.col("i")
    base = F.lit(base_demand) * (F.lit(0.5) + _uniform(seed, "base", p))
    u1, u2 = _uniform(seed, "n1", p, i), _uniform(seed, "n2", p, i)
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)  # Box-Muller
    two_pi = F.lit(2 * math.pi)
    demand = (
        base
        * (F.lit(1.0) + F.lit(trend) * i)
        * (F.lit(1.0) + F.lit(0.3) * F.sin(two_pi * i / F.lit(7)))
        * (F.lit(1.0) + F.lit(0.15) * F.sin(two_pi * i / F.lit(365)))
        * F.exp(F.lit(noise_std) * normal)
    )
    price = F.lit(10.0) + F.lit(5.0) * _uniform(seed, "price", p, i)
    first = as_of - dt.timedelta(days=n_days - 1)
    return rows.select(
        F.date_add(F.lit(first), i).alias("date"),
        "product_id",
        F.round(demand, 1).alias("quantity_sold"),
        F.round(demand * price, 2).alias("revenue"),
        (_uniform(seed, "promo", p, i) < F.lit(0.1)).alias("is_promotion"),
    )
