"""Streaming ingest of sale events into actuals, with rollups kept current.

Each micro-batch, inside ``foreachBatch``:

1. keeps the first arrival of each delivery id and drops deliveries that an
   earlier batch already applied, however long ago (see ``deliveries``);
2. parses and validates payloads; rejects go to the quarantine;
3. writes the batch's per-key delta (summed quantity, last revenue, first
   promotion flag, with arrival positions) to ``deltas/batch_id=N``;
4. rewrites the rollup partitions touched by the batch, for which it reads
   only the dates that their buckets hold.

Every write of batch N goes to its own ``batch_id=N`` partition (or to the
touched bucket partitions) with overwrite, so a batch replayed after a
failure rewrites the same data instead of adding it twice.  The table of
record is the base actuals folded with all deltas; ``compact`` writes that
fold to a new location.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import bucket_start
from tempora.operators import rollups as R
from tempora.operators import tables as T
from tempora.sources import events as ev
from tempora.streaming.deliveries import latest_batch, merged, not_in

GRAINS = ("day", "week", "month")


class SalesIngestState:
    """Folder layout of one ingest: the base table, logs, deltas and rollups."""

    def __init__(self, root: str, base_actuals_path: str):
        self.root = root.rstrip("/")
        self.base_actuals_path = base_actuals_path

    @property
    def deliveries(self) -> str:
        return f"{self.root}/deliveries"

    @property
    def deltas(self) -> str:
        return f"{self.root}/deltas"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def rollup(self, grain: str) -> str:
        return f"{self.root}/rollups/{grain}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


def current_deltas(spark: SparkSession, state: SalesIngestState, before_batch: int | None = None) -> DataFrame | None:
    deltas = _read_or_none(spark, state.deltas)
    if deltas is not None and before_batch is not None:
        deltas = deltas.filter(F.col("batch_id") <= F.lit(before_batch))
    return deltas


def current_actuals(
    spark: SparkSession,
    state: SalesIngestState,
    upto_batch: int | None = None,
    within: list[tuple[dt.date, dt.date]] | None = None,
) -> DataFrame:
    """Base actuals with all applied deltas folded in (the table of record).

    ``within`` restricts both scans to ranges of dates (a pushed filter).
    """
    base = spark.read.parquet(state.base_actuals_path)
    deltas = current_deltas(spark, state, upto_batch)
    if within is not None:
        dates = reduce(or_, [F.col("date").between(F.lit(first), F.lit(last)) for first, last in within])
        base = base.filter(dates)
        deltas = deltas.filter(dates) if deltas is not None else None
    if deltas is None:
        return base
    folded = T.fold_deltas(deltas)
    return T.apply_deltas(base, folded, F.col("d.stamp"))


def _arrival() -> Column:
    return F.struct(
        F.col("broker_ts").alias("_o0"), F.col("stream_partition").alias("_o1"), F.col("stream_offset").alias("_o2")
    )


def _part(date: Column, grain: str) -> Column:
    """Storage partition of a row: the month in which its bucket starts."""
    return F.trunc(bucket_start(date, R.GRAIN_DAYS[grain]), "month")


def _partitioned(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn("part", F.trunc("bucket", "month"))


def _spans(parts: list[Row]) -> list[tuple[dt.date, dt.date]]:
    """The dates that the buckets starting in the months ``parts`` can hold, as few ranges."""
    spans: list[tuple[dt.date, dt.date]] = []
    for month, days in sorted((row["part"], R.GRAIN_DAYS[row["grain"]]) for row in parts):
        end = (month + dt.timedelta(days=31)).replace(day=1) + dt.timedelta(days=days - 2)
        if spans and month <= spans[-1][1] + dt.timedelta(days=1):
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((month, end))
    return spans


def refresh_rollups(spark: SparkSession, state: SalesIngestState, batch_deltas: DataFrame, batch_id: int) -> None:
    """Rewrite, per grain, only the storage partitions holding buckets the batch touched.

    Touched partitions are one per month of bucket starts, so their list is
    bounded by the time span and is broadcast for the semi-join.
    """
    # One row for each grain and month of bucket starts: bounded by the calendar.
    parts = [batch_deltas.select(F.lit(grain).alias("grain"), _part(F.col("date"), grain).alias("part")) for grain in GRAINS]
    touched_parts = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct().collect()
    if not touched_parts:
        return
    actuals = current_actuals(spark, state, batch_id, within=_spans(touched_parts)).persist()
    try:
        for grain in GRAINS:
            touched = batch_deltas.select(_part(F.col("date"), grain).alias("_p")).distinct()
            rows = actuals.withColumn("_p", _part(F.col("date"), grain)).join(
                F.broadcast(touched), "_p", "left_semi"
            ).drop("_p")
            _partitioned(R.rollup(rows, grain)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("part").parquet(state.rollup(grain))
    finally:
        actuals.unpersist()


class IngestBatch:
    """The ``foreachBatch`` function of the sale-event ingest."""

    def __init__(self, state: SalesIngestState, with_rollups: bool = True, stamp: dt.datetime | None = None):
        self.state = state
        self.with_rollups = with_rollups
        self.stamp = stamp

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        st = self.state
        deliveries = ev.first_deliveries(batch)
        before = latest_batch(spark, st.deliveries, batch_id)
        seen = None if before is None else spark.read.parquet(before)
        if seen is not None:
            deliveries = not_in(deliveries, seen)
        parsed = ev.parse_events(deliveries).persist()
        try:
            merged(parsed, seen).write.mode("overwrite").parquet(f"{st.deliveries}/batch_id={batch_id}")
            ev.rejected_events(parsed).write.mode("overwrite").parquet(f"{st.rejects}/batch_id={batch_id}")
            stamp = F.lit(self.stamp) if self.stamp else F.current_timestamp()
            deltas = T.event_deltas(ev.accepted_events(parsed), _arrival()).withColumn("stamp", stamp)
            # Sorted, so that the files' date statistics let later batches pass over them.
            deltas.sort("date").write.mode("overwrite").parquet(f"{st.deltas}/batch_id={batch_id}")
        finally:
            parsed.unpersist()
        if self.with_rollups:
            written = spark.read.parquet(f"{st.deltas}/batch_id={batch_id}")
            refresh_rollups(spark, st, written, batch_id)


def seed_rollups(spark: SparkSession, state: SalesIngestState) -> None:
    """Initial rollups of the base table, one partition per bucket."""
    base = spark.read.parquet(state.base_actuals_path)
    for grain in GRAINS:
        _partitioned(R.rollup(base, grain)).write.partitionBy("part").parquet(state.rollup(grain))


def ingest_sales_stream(
    spark: SparkSession,
    events: DataFrame,
    state: SalesIngestState,
    with_rollups: bool = True,
    stamp: dt.datetime | None = None,
) -> None:
    """Consume ``events`` (a streaming DataFrame) into the ingest state until caught up."""
    from tempora.streaming.sources import run_available

    builder = events.writeStream.foreachBatch(IngestBatch(state, with_rollups, stamp))
    run_available(builder, state.checkpoint)


def compact(spark: SparkSession, state: SalesIngestState, target: str) -> str:
    """Write the folded table of record to ``target`` (a new location) and return it."""
    current_actuals(spark, state).write.parquet(target)
    return target


def rollup_table(spark: SparkSession, state: SalesIngestState, grain: str) -> DataFrame:
    return spark.read.parquet(state.rollup(grain)).drop("part")
