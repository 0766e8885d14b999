"""Model registry, forecast, accuracy, drift and alert table queries and updates.

Per-key "newest row" lookups use ``row_number`` over a window partitioned by
the key (planned with a group limit); global page orderings use top-k plans
or the distributed numbering of ``global_positions``.  Table updates are
joins of the whole table with a change set: with one model per series the
registry and alert tables grow with the panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.functions.dates import as_date, utc_timestamp_lit
from tempora.functions.ordering import global_positions

SEVERITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_forecasts(
    forecasts: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    model_id: int | None = None,
    keys: tuple[str, ...] = ("model_id", "product_id", "target_date"),
) -> DataFrame:
    """Newest forecast per (model, product, target date) with target in [start, end].

    The store is not part of the default key; ties go to the smaller store,
    then the greater version (NULL last), then the smaller forecast id.
    """
    rows = forecasts.filter(F.col("target_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    if model_id is not None:
        rows = rows.filter(F.col("model_id") == F.lit(model_id))
    newest = newest_per_key(
        rows,
        list(keys),
        [
            F.col("forecast_date").desc(),
            F.col("store_id").asc(),
            F.col("forecast_version").desc_nulls_last(),
            F.col("forecast_id").asc(),
        ],
    )
    return newest.select(
        "model_id",
        "product_id",
        "target_date",
        "store_id",
        "forecast_date",
        "predicted_qty",
        "yhat_lower",
        "yhat_upper",
        "forecast_version",
    )


def mean_coverage(accuracy: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """100 x mean interval coverage per model over the last ``days``."""
    end = as_date(as_of)
    rows = accuracy.filter(
        F.col("evaluation_date").between(F.lit(end - dt.timedelta(days=days)), F.lit(end))
    )
    return rows.groupBy("model_id").agg((F.avg("coverage_pct") * F.lit(100.0)).alias("coverage_pct"))


def accuracy_history(
    accuracy: DataFrame, since: dt.date | str, limit: int = 90, model_id: int | None = None
) -> DataFrame:
    """Accuracy snapshots per model, newest first, at most ``limit`` per model."""
    rows = accuracy.filter(F.col("evaluation_date") >= F.lit(as_date(since)))
    if model_id is not None:
        rows = rows.filter(F.col("model_id") == F.lit(model_id))
    w = Window.partitionBy("model_id").orderBy(F.col("evaluation_date").desc(), F.col("accuracy_id").desc())
    return (
        rows.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= F.lit(limit))
        .select(
            "model_id",
            "position",
            "accuracy_id",
            "evaluation_date",
            "horizon_days",
            "mae",
            "rmse",
            "mape",
            "bias",
            "wmape",
            "mase",
            "coverage_pct",
        )
    )


def latest_drift(drift: DataFrame) -> DataFrame:
    """The newest drift row of each model (ties: greater drift id)."""
    return newest_per_key(
        drift, ["model_id"], [F.col("check_timestamp").desc(), F.col("drift_id").desc()]
    ).select(
        "model_id",
        "drift_id",
        "check_timestamp",
        "feature_name",
        "drift_method",
        "drift_score",
        "drift_detected",
    )


def drifted_features(drift: DataFrame, model_id: int | None = None) -> DataFrame:
    """Detected drift findings in time order."""
    rows = drift.filter(F.col("drift_detected") == F.lit(True))
    if model_id is not None:
        rows = rows.filter(F.col("model_id") == F.lit(model_id))
    return rows.select(
        "drift_id",
        "model_id",
        "check_timestamp",
        "feature_name",
        "drift_method",
        "drift_score",
        "drift_threshold",
    ).orderBy("check_timestamp", "drift_id")


def severity_rank(col: str = "severity") -> Column:
    rank = F.lit(len(SEVERITY_ORDER) + 1)
    for i, name in reversed(list(enumerate(SEVERITY_ORDER, start=1))):
        rank = F.when(F.col(col) == F.lit(name), F.lit(i)).otherwise(rank)
    return rank.cast("int")


def active_alerts(alerts: DataFrame, limit: int | None = None) -> DataFrame:
    """Unacknowledged alerts, most severe first, then newest, numbered from 1."""
    rows = alerts.filter(F.col("acknowledged") == F.lit(False)).select(
        "alert_id", "model_id", "alert_type", "severity", "created_at", severity_rank().alias("severity_rank")
    )
    order = [F.col("severity_rank").asc(), F.col("created_at").desc(), F.col("alert_id").desc()]
    if limit is not None:
        top = rows.orderBy(*order).limit(limit)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        numbered = global_positions(rows, order)
    return numbered.select(
        "position", "alert_id", "model_id", "alert_type", "severity", "severity_rank", "created_at"
    )


def list_models(registry: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of the registry, newest first."""
    order = [F.col("created_at").desc_nulls_last(), F.col("model_id").desc()]
    page = registry.orderBy(*order).offset(offset).limit(limit)
    return page.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int").alias("position"),
        "model_id",
        "model_name",
        "model_type",
        "model_version",
        "status",
        "created_at",
    )


def _newest_active(registry: DataFrame, key: str) -> DataFrame:
    return newest_per_key(
        registry.filter(F.col("status") == F.lit("active")),
        [key],
        [F.col("created_at").desc_nulls_last(), F.col("model_id").desc()],
    )


def active_model(registry: DataFrame, model_type: str | None = None) -> DataFrame:
    """The newest active model per model type."""
    rows = _newest_active(registry, "model_type")
    if model_type is not None:
        rows = rows.filter(F.col("model_type") == F.lit(model_type))
    return rows.select("model_type", "model_id", "model_name", "model_version", "artifact_path")


def model_by_version(registry: DataFrame, lookups: DataFrame) -> DataFrame:
    """Registry rows matching (model_name, model_version) lookups exactly."""
    wanted = lookups.select("model_name", "model_version").distinct()
    return registry.join(wanted, ["model_name", "model_version"], "inner").select(
        "model_name", "model_version", "model_id", "model_type", "status"
    )


def json_number(json_text: Column, key: str) -> Column:
    """A finite number under ``key`` of a JSON object; NULL otherwise."""
    value = F.try_variant_get(F.try_parse_json(json_text), F.lit(f"$.{key}"), "double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def model_metrics(registry: DataFrame) -> DataFrame:
    """Training MAPE and R2 of the newest active model of each name."""
    rows = _newest_active(registry, "model_name")
    return rows.select(
        "model_name",
        "model_id",
        json_number(F.col("training_metrics"), "mape").alias("mape"),
        json_number(F.col("training_metrics"), "r2").alias("r2"),
    )


def next_versions(registry: DataFrame, batch: DataFrame) -> DataFrame:
    """``batch`` with the version after the highest ``v<number>`` of each model name (v1 for a new name)."""
    number = F.regexp_extract("model_version", r"^v(\d+)$", 1).try_cast("int")
    highest = registry.groupBy("model_name").agg(F.max(number).alias("_highest"))
    following = (F.coalesce("_highest", F.lit(0)) + F.lit(1)).cast("string")
    return batch.join(highest, "model_name", "left").withColumn(
        "model_version", F.concat(F.lit("v"), following)
    ).drop("_highest")


def register_models(registry: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch of new model versions into (accepted, refused).

    A row is refused when its (model_name, model_version) already exists or
    repeats within the batch.  Accepted rows get a new id above the current
    maximum (one aggregate of the registry) and status 'active' by default.
    """
    key = ["model_name", "model_version"]
    counted = batch.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    existing = registry.select(*key).distinct().withColumn("_exists", F.lit(True))
    marked = counted.join(existing, key, "left")
    refused = marked.filter(F.col("_exists") | (F.col("_n") > 1)).withColumn(
        "reason", F.when(F.col("_exists"), F.lit("exists")).otherwise(F.lit("duplicate_in_batch"))
    )
    accepted = marked.filter(F.col("_exists").isNull() & (F.col("_n") == 1)).drop("_n", "_exists")
    # One scalar: the largest id in use.  New ids continue above it.
    base = registry.agg(F.coalesce(F.max("model_id"), F.lit(0))).first()[0]
    numbered = global_positions(accepted, [F.col("model_name"), F.col("model_version")], "_pos")
    accepted = (
        numbered.withColumn("model_id", F.lit(base) + F.col("_pos"))
        .withColumn("status", F.coalesce(F.col("status"), F.lit("active")))
        .drop("_pos")
    )
    return accepted, refused.drop("_n", "_exists")


def set_model_status(registry: DataFrame, changes: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Apply (model_id, new_status) changes; retired_at is stamped only on retirement."""
    ch = changes.select("model_id", F.col("status").alias("_new"))
    joined = registry.join(ch, "model_id", "left")
    changed = F.col("_new").isNotNull()
    return joined.withColumn(
        "retired_at",
        F.when(changed & (F.col("_new") == F.lit("retired")), utc_timestamp_lit(as_of)).otherwise(
            F.col("retired_at")
        ),
    ).withColumn("status", F.when(changed, F.col("_new")).otherwise(F.col("status"))).drop("_new")


def acknowledge_alerts(alerts: DataFrame, acks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply acknowledgements; returns (updated alerts, acks of unknown alerts).

    Per alert the latest ack by ``acked_at`` wins (ties: smaller trimmed name).
    """
    cleaned = acks.withColumn("acknowledged_by", F.trim(F.col("acknowledged_by")))
    latest = cleaned.groupBy("alert_id").agg(
        F.min_by(
            F.struct("acknowledged_by", "acked_at"),
            F.struct(
                (-F.unix_micros("acked_at")).alias("newest"),
                F.col("acknowledged_by").isNull().alias("nameless"),
                F.col("acknowledged_by"),
            ),
        ).alias("_ack")
    )
    unknown = cleaned.join(alerts.select("alert_id"), "alert_id", "left_anti")
    joined = alerts.join(latest, "alert_id", "left")
    has = F.col("_ack").isNotNull()
    updated = (
        joined.withColumn("acknowledged", F.when(has, F.lit(True)).otherwise(F.col("acknowledged")))
        .withColumn(
            "acknowledged_by", F.when(has, F.col("_ack.acknowledged_by")).otherwise(F.col("acknowledged_by"))
        )
        .withColumn("acknowledged_at", F.when(has, F.col("_ack.acked_at")).otherwise(F.col("acknowledged_at")))
        .drop("_ack")
    )
    return updated, unknown


LATEST_FORECASTS_SQL = """
SELECT model_id, product_id, target_date, store_id, forecast_date, predicted_qty, yhat_lower,
       yhat_upper, forecast_version
FROM forecasts WHERE target_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-31'
QUALIFY ROW_NUMBER() OVER (PARTITION BY model_id, product_id, target_date
    ORDER BY forecast_date DESC, store_id, forecast_version DESC NULLS LAST, forecast_id) = 1
"""

MEAN_COVERAGE_SQL = """
SELECT model_id, 100.0 * AVG(coverage_pct) AS coverage_pct FROM forecast_accuracy
WHERE evaluation_date BETWEEN DATE '2025-05-31' AND DATE '2025-06-30' GROUP BY model_id
"""

ACCURACY_HISTORY_SQL = """
SELECT model_id, CAST(ROW_NUMBER() OVER (PARTITION BY model_id
           ORDER BY evaluation_date DESC, accuracy_id DESC) AS INTEGER) AS position,
       accuracy_id, evaluation_date, horizon_days, mae, rmse, mape, bias, wmape, mase, coverage_pct
FROM forecast_accuracy WHERE evaluation_date >= DATE '2024-07-01'
QUALIFY position <= 90
"""

LATEST_DRIFT_SQL = """
SELECT model_id, drift_id, check_timestamp, feature_name, drift_method, drift_score, drift_detected
FROM drift_metrics
QUALIFY ROW_NUMBER() OVER (PARTITION BY model_id ORDER BY check_timestamp DESC, drift_id DESC) = 1
"""

DRIFTED_FEATURES_SQL = """
SELECT drift_id, model_id, check_timestamp, feature_name, drift_method, drift_score, drift_threshold
FROM drift_metrics WHERE drift_detected ORDER BY check_timestamp, drift_id
"""

ACTIVE_ALERTS_SQL = """
WITH a AS (
  SELECT alert_id, model_id, alert_type, severity, created_at,
         CAST(CASE severity WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 3
              WHEN 'LOW' THEN 4 ELSE 5 END AS INTEGER) AS severity_rank
  FROM alerts WHERE acknowledged = false)
SELECT ROW_NUMBER() OVER (ORDER BY severity_rank, created_at DESC, alert_id DESC) AS position,
       alert_id, model_id, alert_type, severity, severity_rank, created_at
FROM a
"""

LIST_MODELS_SQL = """
SELECT CAST(40 + ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, model_id DESC) AS INTEGER)
         AS position, model_id, model_name, model_type, model_version, status, created_at
FROM (SELECT * FROM model_registry ORDER BY created_at DESC NULLS LAST, model_id DESC
      LIMIT 20 OFFSET 40)
"""

ACTIVE_MODEL_SQL = """
SELECT model_type, model_id, model_name, model_version, artifact_path FROM model_registry
WHERE status = 'active'
QUALIFY ROW_NUMBER() OVER (PARTITION BY model_type ORDER BY created_at DESC NULLS LAST, model_id DESC) = 1
"""

MODEL_METRICS_SQL = """
WITH a AS (
  SELECT * FROM model_registry WHERE status = 'active'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY created_at DESC NULLS LAST, model_id DESC) = 1),
j AS (SELECT model_name, model_id,
             TRY_CAST(json_extract(CASE WHEN json_valid(training_metrics) THEN training_metrics END, '$.mape')
                      AS DOUBLE) AS mape,
             TRY_CAST(json_extract(CASE WHEN json_valid(training_metrics) THEN training_metrics END, '$.r2')
                      AS DOUBLE) AS r2
      FROM a)
SELECT model_name, model_id,
       CASE WHEN isfinite(mape) THEN mape END AS mape, CASE WHEN isfinite(r2) THEN r2 END AS r2
FROM j
"""

ACKNOWLEDGE_ALERTS_SQL = """
WITH k AS (
  SELECT alert_id, TRIM(acknowledged_by) AS who, acked_at FROM alert_acks
  QUALIFY ROW_NUMBER() OVER (PARTITION BY alert_id ORDER BY acked_at DESC,
                             TRIM(acknowledged_by) ASC NULLS LAST) = 1)
SELECT a.alert_id,
       CASE WHEN k.alert_id IS NOT NULL THEN true ELSE a.acknowledged END AS acknowledged,
       CASE WHEN k.alert_id IS NOT NULL THEN k.who ELSE a.acknowledged_by END AS acknowledged_by,
       CASE WHEN k.alert_id IS NOT NULL THEN k.acked_at ELSE a.acknowledged_at END AS acknowledged_at
FROM alerts a LEFT JOIN k ON a.alert_id = k.alert_id
"""
