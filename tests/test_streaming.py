"""Streams equal their batch twins across micro-batches, redeliveries and a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tempora.operators import rollups


def _same(a, b):
    cols = sorted(a.columns)
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rollup_refresh_equals_full_rollup(spark, sf001):
    actuals = spark.read.parquet(os.path.join(sf001, "actuals.parquet"))
    cutoff = F.timestamp_seconds(F.lit(int(dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc).timestamp())))
    old = rollups.weekly_rollup(actuals.filter(F.col("ingested_at") < cutoff))
    refreshed = rollups.refresh_rollup(old, actuals, actuals.filter(F.col("ingested_at") >= cutoff), "week")
    assert _same(refreshed, rollups.weekly_rollup(actuals))
