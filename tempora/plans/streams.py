"""Streaming jobs over landed tables read as file streams.

Each job runs its stream until caught up, then starts it again from the same
checkpoint: the restart must find nothing new and change nothing, which is
the resume guarantee the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.session import new_run_dir
from tempora.sources.events import DEMAND_EVENTS_SCHEMA
from tempora.sources.load import LOAD_READINGS_SCHEMA
from tempora.sources.tables import read_table, table_path
from tempora.streaming import ingest as si
from tempora.streaming import load as sl
from tempora.streaming import publish as sp
from tempora.streaming.sources import table_stream

FORECAST_SCHEMA_TABLE = "forecasts"


def _ingest(spark: SparkSession, data_dir: str, job: str, with_rollups: bool) -> si.SalesIngestState:
    state = si.SalesIngestState(new_run_dir(spark, job), table_path(data_dir, "actuals"))
    if with_rollups:
        si.seed_rollups(spark, state)
    for _ in range(2):  # run, then restart from the checkpoint
        events = table_stream(spark, data_dir, "demand_events", DEMAND_EVENTS_SCHEMA)
        si.ingest_sales_stream(spark, events, state, with_rollups)
    return state


def ingest_sales_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the sale-event stream into actuals; the compacted table of record."""
    state = _ingest(spark, data_dir, "ingest_sales_events", with_rollups=False)
    target = si.compact(spark, state, f"{state.root}/actuals")
    return spark.read.parquet(target).select(
        "tenant_id", "product_id", "store_id", "date", "quantity_sold", "revenue", "is_promotion"
    )


def stream_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, week and 30-day rollups kept current while events stream into actuals."""
    state = _ingest(spark, data_dir, "stream_rollups", with_rollups=True)
    parts = [
        si.rollup_table(spark, state, grain).select(
            F.lit(grain).alias("grain"),
            F.col("bucket").cast("date").alias("bucket"),
            "tenant_id",
            "product_id",
            "store_id",
            "total_qty",
            "total_revenue",
            "avg_qty",
            "transaction_count",
        )
        for grain in si.GRAINS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _load_monitor(spark: SparkSession, data_dir: str, job: str, totals: bool, peaks: bool) -> sl.LoadMonitorState:
    state = sl.LoadMonitorState(new_run_dir(spark, job))
    for _ in range(2):
        readings = table_stream(spark, data_dir, "load_readings", LOAD_READINGS_SCHEMA)
        sl.monitor_load_stream(spark, readings, state, job, totals, peaks)
    return state


def stream_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.totals_table(spark, _load_monitor(spark, data_dir, "stream_load_totals", True, False))


def stream_load_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.peaks_table(spark, _load_monitor(spark, data_dir, "stream_load_peaks", False, True))


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored forecast once, as (forecast_id, key, value) messages."""
    run = new_run_dir(spark, "publish_forecasts")
    schema = read_table(spark, data_dir, FORECAST_SCHEMA_TABLE).schema
    for _ in range(2):
        stream = table_stream(spark, data_dir, FORECAST_SCHEMA_TABLE, schema)
        sp.publish_stream(stream, f"{run}/messages", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/messages")
