"""Publish stored forecasts as keyed JSON messages.

The forecasts table is read as a stream and written to a compressed file
sink.  The file sink commits each micro-batch in its metadata log, and the
checkpoint records which input files were published, so a restarted job
neither loses nor repeats a message (``forecast_id`` identifies one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.streaming.sources import run_available


def forecast_messages(forecasts: DataFrame) -> DataFrame:
    """(forecast_id, key, value): key = product id text, value = the row as JSON."""
    value: Column = F.to_json(
        F.struct(
            "product_id",
            F.date_format("target_date", "yyyy-MM-dd").alias("target_date"),
            F.date_format("forecast_date", "yyyy-MM-dd").alias("forecast_date"),
            "horizon_days",
            "predicted_qty",
            "yhat_lower",
            "yhat_upper",
            "model_id",
            "forecast_version",
        ),
        {"ignoreNullFields": "false"},
    )
    return forecasts.select("forecast_id", F.col("product_id").cast("string").alias("key"), value.alias("value"))


def publish_stream(forecasts_stream: DataFrame, sink: str, checkpoint: str, compression: str = "zstd") -> None:
    builder = (
        forecast_messages(forecasts_stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("compression", compression)
        .outputMode("append")
    )
    run_available(builder, checkpoint)
