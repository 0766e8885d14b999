"""Drift of recent sales for every day of the history, from mergeable daily summaries.

A day's values are summarised once, as a quantile sketch of bounded size.  Any
window of days is then a merge of sketches, so a check costs the same however
many rows the days hold, and a new day adds one summary instead of a reread.
Windows take whole blocks of ``BLOCK_DAYS`` days where they can, which leaves
about 30 summaries to merge for 121 days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.config import DriftConfig
from tempora.operators.drift import NUMERIC_FEATURES, distribution_distances

BLOCK_DAYS = 8
#: Rank error of a sketch is about 0.0024 at 99% confidence.
SKETCH_SIZE = 2000
#: Each window's distribution is compared at this many of its quantiles.
POINTS = 500
MIN_VALUES = 30


def daily_summaries(actuals: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES) -> DataFrame:
    """One row per feature and date: ``n`` non-null values and their quantile ``sketch``."""
    values = actuals.select("date", *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        "date", list(features), "feature_name", "value"
    )
    return (
        values.where("date is not null and value is not null")
        .groupBy("feature_name", "date")
        .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    )


def _days_covering(start: str, end: str, nearest: int, farthest: int) -> str:
    """SQL array of the days whose window, ``farthest`` to ``nearest`` days back, holds [start, end]."""
    first, last = f"date_add({end}, {nearest})", f"date_add({start}, {farthest})"
    return f"if({first} <= {last}, sequence({first}, {last}), array())"


def window_summaries(
    daily: DataFrame, first: dt.date, last: dt.date, cfg: DriftConfig = DriftConfig()
) -> DataFrame:
    """``n`` and ``sketch`` of both windows of every day from ``first`` to ``last``, per feature.

    ``daily`` comes from ``daily_summaries``.  Windows without values have no row.
    """
    block = F.date_sub("date", F.pmod(F.unix_date("date"), F.lit(BLOCK_DAYS)))
    days = daily.withColumn("start", block).withColumn("end", F.date_add("start", BLOCK_DAYS - 1))
    blocks = days.groupBy("feature_name", "start", "end").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )

    windows = {"current": (0, cfg.current_days), "reference": (cfg.current_days + 1, cfg.current_days + cfg.reference_days)}
    parts = []
    for name, reach in windows.items():
        by_block = _days_covering("start", "end", *reach)
        alone = f"array_except({_days_covering('date', 'date', *reach)}, {by_block})"
        for rows, served in ((blocks, by_block), (days, alone)):
            parts.append(
                rows.select("feature_name", F.explode(F.expr(served)).alias("day"), F.lit(name).alias("window"), "n", "sketch")
            )
    pieces = parts[0]
    for part in parts[1:]:
        pieces = pieces.unionByName(part)
    return (
        pieces.where(F.col("day").between(F.lit(first), F.lit(last)))
        .groupBy("feature_name", "day", "window")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    )


def drift_history(windows: DataFrame) -> DataFrame:
    """KS statistic between the current and the reference window of every day.

    ``windows`` comes from ``window_summaries``.  A day has a row for each
    feature of which both windows hold at least ``MIN_VALUES`` values.  Counts
    are exact; the statistic is within 0.01 of the exact one.
    """
    # The windows' evenly spaced quantiles stand for their values: a sample of bounded size.
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    values = windows.select(
        "feature_name", "day", "window", F.explode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("value")
    )
    distance = distribution_distances(values, ["feature_name", "day"]).drop("wasserstein")
    counts = windows.groupBy("feature_name", "day").agg(
        *[F.sum(F.when(F.col("window") == name, F.col("n"))).alias(f"n_{name}") for name in ("reference", "current")]
    )
    enough = (F.col("n_reference") >= MIN_VALUES) & (F.col("n_current") >= MIN_VALUES)
    return counts.where(enough).join(distance, ["feature_name", "day"])
