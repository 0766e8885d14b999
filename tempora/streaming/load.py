"""Streaming grid-load monitors: hourly system totals and per-region peaks.

A late or revised reading enters the mean of its region and hour, however old,
so the valid raw readings are kept, by the month of their hour.  A batch reads
and rebuilds only the months that its readings fall in; its cost follows from
the batch, not from the length of the history.  A region's latest load and peak
come from one summary row a month.  Every output is a partition that a replayed
batch writes again with the same content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators import load as ops
from tempora.sources.load import parse_readings
from tempora.streaming.sources import run_available

READINGS = "timestamp timestamp_ntz, region string, demand_mw double, month int"
TOTALS = "timestamp timestamp_ntz, total_mw double, peak_region string, peak_mw double, month int"
PEAKS = "region string, latest_ts timestamp_ntz, latest_mw double, peak_mw double, month int"


class LoadMonitorState:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def totals(self) -> str:
        return f"{self.root}/totals"

    @property
    def peaks(self) -> str:
        return f"{self.root}/peaks"

    @property
    def peak_updates(self) -> str:
        return f"{self.root}/peak-updates"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoint-{name}"


def _normalized(rows: DataFrame) -> DataFrame:
    """Mean of distinct values per (region, hour), as in batch normalisation."""
    return rows.groupBy("timestamp", "region").agg(
        (F.sum_distinct("demand_mw") / F.count_distinct("demand_mw")).alias("demand_mw")
    )


def region_peaks(load: DataFrame, *keys: str) -> DataFrame:
    """Per region (and ``keys``): latest timestamp, its load and the peak."""
    return load.groupBy("region", *keys).agg(
        F.max("timestamp").alias("latest_ts"),
        F.max_by("demand_mw", "timestamp").alias("latest_mw"),
        F.max("demand_mw").alias("peak_mw"),
    )


def _current_peaks(monthly: DataFrame) -> DataFrame:
    """``region_peaks`` of the whole history from those of its months."""
    return monthly.groupBy("region").agg(
        F.max("latest_ts").alias("latest_ts"),
        F.max_by("latest_mw", "latest_ts").alias("latest_mw"),
        F.max("peak_mw").alias("peak_mw"),
    )


def _month(timestamp: str) -> Column:
    return (F.year(timestamp) * 100 + F.month(timestamp)).alias("month")


class LoadBatch:
    """``foreachBatch`` function keeping totals and/or peaks current."""

    def __init__(self, state: LoadMonitorState, totals: bool = True, peaks: bool = True):
        self.state, self.totals, self.peaks = state, totals, peaks

    def touched(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All readings up to a batch, of the months in which that batch has readings."""
        st = self.state
        mine = spark.read.schema(READINGS).parquet(f"{st.readings}/batch_id={batch_id}")
        # A number for each calendar month: a bounded list, which selects the folders to read.
        months = [row[0] for row in mine.select("month").distinct().collect()]
        stored = spark.read.schema(f"{READINGS}, batch_id int").parquet(st.readings)
        return stored.where((F.col("batch_id") <= batch_id) & F.col("month").isin(months)).drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        st = self.state
        valid = parse_readings(batch).withColumn("month", _month("timestamp"))
        valid.repartition("month").write.mode("overwrite").partitionBy("month").parquet(
            f"{st.readings}/batch_id={batch_id}"
        )
        rows = self.touched(spark, batch_id)
        by_month = {"partitionOverwriteMode": "dynamic"}
        load = _normalized(rows).withColumn("month", _month("timestamp"))
        if self.totals:
            totals = ops.load_totals(load).withColumn("month", _month("timestamp"))
            totals.write.mode("overwrite").options(**by_month).partitionBy("month").parquet(st.totals)
        if self.peaks:
            region_peaks(load, "month").write.mode("overwrite").options(**by_month).partitionBy("month").parquet(st.peaks)
            mine = spark.read.schema(READINGS).parquet(f"{st.readings}/batch_id={batch_id}")
            updated = peaks_table(spark, st).join(mine.select("region").distinct(), "region", "left_semi")
            updated.write.mode("overwrite").parquet(f"{st.peak_updates}/batch_id={batch_id}")


def monitor_load_stream(
    spark: SparkSession, readings: DataFrame, state: LoadMonitorState, name: str, totals: bool, peaks: bool
) -> None:
    builder = readings.writeStream.foreachBatch(LoadBatch(state, totals, peaks))
    run_available(builder, state.checkpoint(name))


def totals_table(spark: SparkSession, state: LoadMonitorState) -> DataFrame:
    return spark.read.schema(TOTALS).parquet(state.totals).drop("month")


def peaks_table(spark: SparkSession, state: LoadMonitorState) -> DataFrame:
    """Each region's latest reading and all-time peak; one row a month and region is read."""
    return _current_peaks(spark.read.schema(PEAKS).parquet(state.peaks))
