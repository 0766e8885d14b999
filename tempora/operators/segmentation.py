"""Two tiers of series for training: the few that earn most, and clusters of the rest.

A model per series pays off where the revenue is.  The long tail is pooled by
how it sells: how often, how unevenly, and how much the weekday matters.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.config import SERIES_KEYS
from tempora.functions.ordering import sum_before
from tempora.session import new_run_dir

SHAPE = ["adi", "cv2", "weekly_strength"]
REVENUE_SHARE = 0.8
CLUSTERS = 5
MAX_ROUNDS = 200


def series_shapes(actuals: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series its revenue and its pattern of demand over the dates it has.

    ``adi`` is dates per date with positive demand, ``cv2`` the squared
    variation of positive demand, ``weekly_strength`` the share of variance
    that the weekday explains.
    """
    days = actuals.groupBy(*keys, "date").agg(F.sum("quantity_sold").cast("double").alias("y"), F.sum("revenue").alias("revenue"))
    weekday = Window.partitionBy(*keys, F.dayofweek("date"))
    positive = F.when(F.col("y") > 0, F.col("y"))
    rows = days.withColumn("usual", F.avg("y").over(weekday))
    stats = rows.groupBy(*keys).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
        F.count("*").alias("n"),
        F.count(positive).alias("n_positive"),
        F.avg(positive).alias("mean"),
        F.var_pop(positive).alias("spread"),
        F.when(F.min("y") < F.max("y"), F.var_pop("usual") / F.var_pop("y")).alias("weekly"),
    )
    return stats.select(
        *keys,
        "revenue",
        (F.col("n") / F.greatest("n_positive", F.lit(1))).alias("adi"),
        F.coalesce(F.col("spread") / (F.col("mean") * F.col("mean")), F.lit(0.0)).alias("cv2"),
        F.coalesce("weekly", F.lit(0.0)).alias("weekly_strength"),
    )


def _distance(centre: np.ndarray) -> Column:
    return sum((F.col("point")[i] - F.lit(float(c))) ** 2 for i, c in enumerate(centre))


def _nearest(centres: np.ndarray) -> Column:
    """The nearest centre as a struct (distance, number)."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]))


def cluster_centres(points: DataFrame, k: int = CLUSTERS, seed: int = 42) -> np.ndarray:
    """Means of up to ``k`` clusters of the arrays ``point``, none of them empty.

    MLlib finds the first centres.  They then move to their clusters' means
    until they stay; a centre that lost all its points moves to the point that
    is farthest from its own.  There are fewer clusters only where there are
    fewer distinct points.
    """
    k = min(k, points.select("point").distinct().limit(k).count())
    if k == 0:
        return np.zeros((0, 0))
    model = KMeans(k=max(k, 2), seed=seed, featuresCol="vector").fit(points.withColumn("vector", array_to_vector("point")))
    centres = np.array(model.clusterCenters())[:k]
    for _ in range(MAX_ROUNDS):
        near = points.select("point", _nearest(centres).alias("near"))
        means = [F.avg(F.col("point")[i]).alias(f"m{i}") for i in range(centres.shape[1])]
        far = F.max_by("point", "near.distance").alias("far")
        found = near.groupBy("near.cluster").agg(F.max("near.distance").alias("distance"), far, *means).orderBy("cluster").collect()
        moved = np.array([[r[f"m{i}"] for i in range(centres.shape[1])] for r in found])
        if len(found) < k:
            centres = np.vstack([moved, max(found, key=lambda r: r.distance).far])
        elif np.allclose(moved, centres, rtol=0, atol=1e-12):
            break
        else:
            centres = moved
    return centres[np.lexsort(centres.T[::-1])]


def segment_series(actuals: DataFrame, share: float = REVENUE_SHARE, k: int = CLUSTERS, keys=SERIES_KEYS) -> DataFrame:
    """Tier and cluster of every series.

    By falling revenue, series are ``individual`` until those before them earn
    ``share`` of the total; the others are ``pooled`` and have a cluster.
    """
    spark = actuals.sparkSession
    run = new_run_dir(spark, "segment_series")
    order = [F.col("revenue").desc(), *map(F.col, keys)]
    ranked = sum_before(series_shapes(actuals, keys), order, "revenue", "_before")
    total = ranked.agg(F.sum("revenue")).first()[0] or 0
    single = F.col("_before") < F.lit(total) * F.lit(str(share)).cast("decimal(10,6)")
    tiers = ranked.withColumn("tier", F.when(single, "individual").otherwise("pooled")).drop("_before")
    tiers.write.parquet(f"{run}/tiers")
    tiers = spark.read.parquet(f"{run}/tiers")
    pooled = tiers.where("tier = 'pooled'")
    widths = pooled.agg(*[F.stddev_pop(c) for c in SHAPE]).first()
    point = F.array(*[F.col(c) / F.lit(float(w or 1.0)) for c, w in zip(SHAPE, widths, strict=True)])
    centres = cluster_centres(pooled.select(point.alias("point")), k)
    cluster = F.lit(None).cast("int") if not len(centres) else F.when(F.col("tier") == "pooled", _nearest(centres)["cluster"])
    columns = [*keys, "revenue", "tier", *SHAPE]
    return tiers.withColumn("point", point).select(*columns, cluster.alias("cluster"))
