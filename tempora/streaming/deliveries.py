"""Which deliveries of a stream have been applied, kept as ranges of offsets.

A broker numbers the messages of each stream partition almost without gaps, so
the applied offsets are few ranges, whatever the age of the stream.  Each batch
reads the ranges that the one before wrote, and writes its own: a batch that is
replayed starts from the same ranges again.  Ranges end at multiples of
``BLOCK`` offsets, which spreads one busy stream partition over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20


def latest_batch(spark: SparkSession, folder: str, before: int) -> str | None:
    """The folder of the last batch earlier than ``before``, or None if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    names = [f.getPath().getName() for f in files.listStatus(path) if f.isDirectory()]
    batches = [int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")]
    earlier = [b for b in batches if b < before]
    return f"{folder}/batch_id={max(earlier)}" if earlier else None


def _block(offset: str):
    return F.floor(F.col(offset) / F.lit(BLOCK)).alias("block")


def not_in(deliveries: DataFrame, seen: DataFrame) -> DataFrame:
    """The deliveries whose offset is in none of the ranges ``seen``."""
    ranges = seen.select(F.col("stream_partition").alias("_partition"), F.col("block").alias("_block"), "low", "high")
    inside = (
        (F.col("stream_partition") == F.col("_partition"))
        & (_block("stream_offset") == F.col("_block"))
        & F.col("stream_offset").between(F.col("low"), F.col("high"))
    )
    return deliveries.join(ranges, inside, "left_anti")


def merged(deliveries: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Ranges (stream_partition, block, low, high) of ``seen`` and the new deliveries together."""
    offset = F.col("stream_offset")
    ranges = deliveries.select("stream_partition", _block("stream_offset"), offset.alias("low"), offset.alias("high"))
    if seen is not None:
        ranges = ranges.unionByName(seen.select(*ranges.columns))
    block = Window.partitionBy("stream_partition", "block").orderBy("low", "high")
    reached = F.max("high").over(block.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("low") <= reached + 1, 0).otherwise(1)
    return (
        ranges.withColumn("_starts", starts)
        .withColumn("_range", F.sum("_starts").over(block.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("stream_partition", "block", "_range")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .drop("_range")
    )
