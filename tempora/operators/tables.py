"""Bulk updates of the fact and bookkeeping tables.

Parquet tables have no MERGE, so every update is a join of the current
table with the change set, written to a new location.  Keys are joined with
plain equality, so a NULL key part never matches (as in SQL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.config import DEFAULT_TENANT
from tempora.sources.events import arrival_order

ACTUALS_KEY = ("product_id", "store_id", "date")
FORECAST_KEY = ("model_id", "product_id", "store_id", "target_date", "forecast_version")

QTY = "decimal(12,2)"
MONEY = "decimal(14,2)"


def _arrival(extra: list[Column] | None = None) -> Column:
    return F.struct(*(extra or []), *[c.alias(f"_o{i}") for i, c in enumerate(arrival_order())])


def event_deltas(events: DataFrame, order: Column | None = None) -> DataFrame:
    """Fold accepted events per actuals key, in arrival order.

    quantity: sum of events (each rounded to 2 decimals as stored);
    revenue: last non-null; promotion: first event's flag.  ``first_at`` /
    ``last_at`` keep the arrival position so deltas of several batches can
    be folded again.
    """
    at = order if order is not None else _arrival()
    return events.groupBy(*ACTUALS_KEY).agg(
        F.sum(F.col("quantity_sold").cast(QTY)).alias("qty"),
        F.max_by(F.col("revenue").cast(MONEY), F.when(F.col("revenue").isNotNull(), at)).alias("revenue"),
        F.max(F.when(F.col("revenue").isNotNull(), at)).alias("revenue_at"),
        F.min_by("is_promotion", at).alias("promotion"),
        F.min(at).alias("first_at"),
    )


def fold_deltas(deltas: DataFrame) -> DataFrame:
    """Combine per-batch deltas (same columns as ``event_deltas``) into one per key."""
    stamp = [F.max("stamp").alias("stamp")] if "stamp" in deltas.columns else []
    return deltas.groupBy(*ACTUALS_KEY).agg(
        F.sum("qty").alias("qty"),
        F.max_by("revenue", "revenue_at").alias("revenue"),
        F.max("revenue_at").alias("revenue_at"),
        F.min_by("promotion", "first_at").alias("promotion"),
        F.min("first_at").alias("first_at"),
        *stamp,
    )


def apply_deltas(actuals: DataFrame, deltas: DataFrame, stamp: Column, touched_only: bool = False) -> DataFrame:
    """Additive upsert of folded deltas into actuals.

    quantity adds; revenue is the last non-null event revenue, else the
    stored one; promotion and tenant keep stored values (new keys: first
    event's flag and the default tenant).  Touched rows get ``stamp`` as
    ``ingested_at``.
    """
    cur = actuals.select(
        "actual_id", "tenant_id", *ACTUALS_KEY, "quantity_sold", "revenue", "is_promotion", "ingested_at"
    )
    how = "right" if touched_only else "full"
    j = cur.alias("a").join(deltas.alias("d"), list(ACTUALS_KEY), how)
    touched = F.col("d.qty").isNotNull() | F.col("d.first_at").isNotNull()
    exists = F.col("a.actual_id").isNotNull()
    return j.select(
        F.coalesce(F.col("a.actual_id"), F.xxhash64(*[F.col(k) for k in ACTUALS_KEY])).alias("actual_id"),
        F.when(exists, F.col("a.tenant_id")).otherwise(F.lit(DEFAULT_TENANT)).alias("tenant_id"),
        *ACTUALS_KEY,
        F.when(touched, (F.coalesce(F.col("a.quantity_sold"), F.lit(0).cast(QTY)) + F.col("d.qty")).cast(QTY))
        .otherwise(F.col("a.quantity_sold"))
        .alias("quantity_sold"),
        F.coalesce(F.col("d.revenue"), F.col("a.revenue")).cast(MONEY).alias("revenue"),
        F.when(exists, F.col("a.is_promotion")).otherwise(F.col("d.promotion")).alias("is_promotion"),
        F.when(touched, stamp).otherwise(F.col("a.ingested_at")).alias("ingested_at"),
    )


def accumulate_actuals(actuals: DataFrame, events: DataFrame, stamp: Column) -> DataFrame:
    """Add a batch of accepted events to actuals; returns only the touched keys."""
    return apply_deltas(actuals, event_deltas(events), stamp, touched_only=True)


def upsert_actuals(actuals: DataFrame, incoming: DataFrame, stamp: Column) -> DataFrame:
    """Replace quantity, revenue and promotion for existing keys; insert new keys.

    Incoming rows without a quantity are skipped (the column is required).
    Amounts are rounded half up to 2 decimals.  Running twice gives the same
    table (up to the ``ingested_at`` stamp of the replaced rows).
    """
    inc = incoming.filter(F.col("quantity_sold").isNotNull()).select(
        *ACTUALS_KEY,
        F.col("quantity_sold").cast(QTY).alias("q"),
        F.col("revenue").cast(MONEY).alias("r"),
        F.col("is_promotion").alias("p"),
    )
    cur = actuals.select(
        "actual_id", "tenant_id", *ACTUALS_KEY, "quantity_sold", "revenue", "is_promotion", "ingested_at"
    )
    j = cur.alias("a").join(inc.alias("i"), list(ACTUALS_KEY), "full")
    hit = F.col("i.q").isNotNull()
    exists = F.col("a.actual_id").isNotNull()
    return j.select(
        F.coalesce(F.col("a.actual_id"), F.xxhash64(*[F.col(k) for k in ACTUALS_KEY])).alias("actual_id"),
        F.when(exists, F.col("a.tenant_id")).otherwise(F.lit(DEFAULT_TENANT)).alias("tenant_id"),
        *ACTUALS_KEY,
        F.when(hit, F.col("i.q")).otherwise(F.col("a.quantity_sold")).alias("quantity_sold"),
        F.when(hit, F.col("i.r")).otherwise(F.col("a.revenue")).alias("revenue"),
        F.when(hit, F.col("i.p")).otherwise(F.col("a.is_promotion")).alias("is_promotion"),
        F.when(hit, stamp).otherwise(F.col("a.ingested_at")).alias("ingested_at"),
    )


def upsert_forecasts(forecasts: DataFrame, run: DataFrame) -> DataFrame:
    """Merge a forecast run on the five-column key; a NULL version never matches.

    On a match prediction, bounds and forecast_date are replaced while
    horizon_days and forecast_id stay; unmatched run rows are added with a
    NULL forecast_id.
    """
    key = list(FORECAST_KEY)
    cond = [F.col(f"t.{k}") == F.col(f"r.{k}") for k in key]
    j = forecasts.alias("t").join(run.alias("r"), cond, "full")
    from_table = F.col("t.model_id").isNotNull()
    from_run = F.col("r.model_id").isNotNull()

    def stored_first(c: str) -> Column:
        return F.when(from_table, F.col(f"t.{c}")).otherwise(F.col(f"r.{c}")).alias(c)

    def run_first(c: str) -> Column:
        return F.when(from_run, F.col(f"r.{c}")).otherwise(F.col(f"t.{c}")).alias(c)

    return j.select(
        F.col("t.forecast_id").alias("forecast_id"),
        *[stored_first(k) for k in ("model_id", "product_id", "store_id")],
        run_first("forecast_date"),
        stored_first("target_date"),
        stored_first("horizon_days"),
        run_first("predicted_qty"),
        run_first("yhat_lower"),
        run_first("yhat_upper"),
        stored_first("forecast_version"),
    )


def key_conflicts(table: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows whose non-null unique key already exists in the table."""
    return batch.select(*key).join(table.select(*key).distinct(), key, "left_semi")


def with_year(actuals: DataFrame) -> DataFrame:
    return actuals.withColumn("tenant_id", F.coalesce("tenant_id", F.lit(DEFAULT_TENANT))).withColumn(
        "year", F.year("date")
    )
