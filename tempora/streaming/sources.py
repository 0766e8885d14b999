"""Stream sources over landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tempora.sources.tables import table_path


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or folder of files) as a file stream.

    New files that land under the same name are picked up by later
    micro-batches; the checkpoint of the consuming query records which files
    were processed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern (of one name), the path may be a single file; a plain path must be a folder.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over all data available now, then stop (resumable from ``checkpoint``)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
