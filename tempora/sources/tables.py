"""Readers of the landed Parquet tables.

Every table lives at ``<data_dir>/<name>.parquet``.  Readers return lazy
DataFrames; column selection and filters applied later are pushed into the
Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_schema(spark: SparkSession, data_dir: str, name: str):
    return read_table(spark, data_dir, name).schema


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the Parquet table at ``path`` lacks.

    Stored files stay as they are; a repeated run adds nothing.  Only the key
    column of the stored table is read.
    """
    try:
        stored = rows.sparkSession.read.parquet(path).select(key)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        rows = rows.join(stored, key, "left_anti")
    rows.write.mode("append").parquet(path)
