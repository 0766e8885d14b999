"""Filing jobs over the landed fetch responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tempora.operators import filings as ops
from tempora.sources.tables import read_table

AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def flatten_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_filings(read_table(spark, data_dir, "filing_responses"))


def filings_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filings_by_ticker(flatten_filings(spark, data_dir))


def filing_features(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return ops.filing_features(flatten_filings(spark, data_dir), as_of)
