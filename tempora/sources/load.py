"""Hourly grid-load readings: raw text times and dirty values to clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.dates import parse_naive_timestamp

LOAD_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("reading_time", T.StringType()),
        T.StructField("avg_load_mw", T.DoubleType()),
    ]
)

GRID_AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("capacity_mw", T.DoubleType()),
    ]
)


def read_load_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOAD_READINGS_SCHEMA).parquet(path)


def parse_readings(raw: DataFrame) -> DataFrame:
    """Row-wise part of normalisation: (timestamp, region, demand_mw), invalid rows dropped."""
    rows = raw.select(
        parse_naive_timestamp(F.col("reading_time")).alias("timestamp"),
        F.col("area_code").alias("region"),
        F.nanvl(F.col("avg_load_mw"), F.lit(None).cast("double")).alias("demand_mw"),
    )
    return rows.dropna(subset=["timestamp", "region", "demand_mw"])


def normalize_load(raw: DataFrame) -> DataFrame:
    """Clean hourly rows, one per (region, timestamp).

    Exact repeats count once; revised readings of one region and hour are
    averaged over their distinct values.
    """
    rows = parse_readings(raw)
    return rows.groupBy("timestamp", "region").agg(
        (F.sum_distinct("demand_mw") / F.count_distinct("demand_mw")).alias("demand_mw")
    )
