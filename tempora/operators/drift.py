"""Data drift between a baseline window and a current window of actuals.

Rows are labelled once (one scan), then every statistic is an aggregate:
distribution distances run over distinct-value counts (a window per feature
over its distinct values, not its rows), bins over per-bin counts, and the
profile over grouped aggregates.  Only per-feature summary numbers reach
the driver, where scalar p-values are computed.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.config import DriftConfig
from tempora.functions import stats
from tempora.functions.dates import as_date
from tempora.operators.rollups import tenant_or_default

NUMERIC_FEATURES = ("quantity_sold", "revenue")
BINARY_FEATURES = ("is_promotion",)


def window_bounds(as_of: dt.date | str, cfg: DriftConfig = DriftConfig()) -> dict[str, tuple[dt.date, dt.date]]:
    end = as_date(as_of)
    cur_start = end - dt.timedelta(days=cfg.current_days)
    ref_end = cur_start - dt.timedelta(days=1)
    ref_start = cur_start - dt.timedelta(days=cfg.reference_days)
    return {"reference": (ref_start, ref_end), "current": (cur_start, end)}


def label_windows(actuals: DataFrame, as_of: dt.date | str, cfg: DriftConfig = DriftConfig()) -> DataFrame:
    """Actuals rows of the two windows with a ``window`` label; other rows dropped."""
    b = window_bounds(as_of, cfg)
    (rs, re), (cs, ce) = b["reference"], b["current"]
    d = F.col("date")
    label = F.when(d.between(F.lit(cs), F.lit(ce)), F.lit("current")).when(
        d.between(F.lit(rs), F.lit(re)), F.lit("reference")
    )
    return actuals.filter(d.between(F.lit(rs), F.lit(ce))).withColumn("window", label)


def drift_windows(actuals: DataFrame, as_of: dt.date | str, cfg: DriftConfig = DriftConfig()) -> DataFrame:
    """One row per window: bounds, row count and whether it is large enough."""
    spark = actuals.sparkSession
    b = window_bounds(as_of, cfg)
    counts = label_windows(actuals, as_of, cfg).groupBy("window").agg(F.count(F.lit(1)).alias("n_rows"))
    bounds = spark.createDataFrame(
        [(name, s, e) for name, (s, e) in b.items()], "window string, start_date date, end_date date"
    )
    return (
        bounds.join(counts, "window", "left")
        .select("window", "start_date", "end_date", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
        .withColumn("enough", F.col("n_rows") >= F.lit(cfg.min_rows))
    )


def _long(labeled: DataFrame, features: tuple[str, ...], keys: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot features into (feature_name, value) rows, NULLs dropped."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    wide = labeled.select(*keys, "window", *cols)
    return wide.unpivot([*keys, "window"], list(features), "feature_name", "value").filter(
        F.col("value").isNotNull()
    )


def _value_counts(values: DataFrame, by: list[str]) -> DataFrame:
    return values.groupBy(*by, "value").agg(
        F.count(F.when(F.col("window") == "reference", 1)).alias("n_ref"),
        F.count(F.when(F.col("window") == "current", 1)).alias("n_cur"),
    )


def _gaps(cdf: DataFrame, by: list[str]) -> DataFrame:
    gap = F.abs(F.col("f_ref") - F.col("f_cur"))
    return cdf.groupBy(*by).agg(
        F.max(gap).alias("ks_statistic"),
        F.sum(F.coalesce(gap * F.col("step"), F.lit(0.0))).alias("wasserstein"),
    )


def distribution_distances(values: DataFrame, by: list[str]) -> DataFrame:
    """KS statistic and Wasserstein-1 distance per small group (e.g. a series' windows).

    ``values`` has ``by`` columns, ``window`` and ``value``.  Counts per
    distinct value are accumulated along the values; the gap of the two
    empirical CDFs gives KS, its integral between consecutive values W1.
    Each group's distinct values meet in one window partition, so use this
    only where a group is bounded (one series over the two windows).
    """
    counts = _value_counts(values, by)
    ordered = Window.partitionBy(*by).orderBy("value")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    cdf = counts.select(
        *by,
        "value",
        F.try_divide(F.sum("n_ref").over(running), F.sum("n_ref").over(whole)).alias("f_ref"),
        F.try_divide(F.sum("n_cur").over(running), F.sum("n_cur").over(whole)).alias("f_cur"),
        (F.lead("value").over(ordered) - F.col("value")).alias("step"),
    )
    return _gaps(cdf, by)


def distribution_distances_ranged(values: DataFrame, by: list[str], chunks: int | None = None) -> DataFrame:
    """As ``distribution_distances`` for large groups (a whole feature across the panel).

    Distinct values are cut into chunks at approximate quantiles (one small
    aggregate per group); running counts are taken inside each chunk and
    shifted by the totals of all earlier chunks, which come from a small
    table of one row per (group, chunk).  No group's values have to fit in
    one task, and the chunking is a deterministic function of the data.
    """
    spark = values.sparkSession
    chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = _value_counts(values, by)
    probs = [i / chunks for i in range(1, chunks)]
    cuts = counts.groupBy(*by).agg(F.percentile_approx("value", probs, 10_000).alias("_cuts"))
    # One row per group: a size-bounded broadcast.
    ranged = counts.join(F.broadcast(cuts), by).withColumn(
        "_chunk", F.size(F.filter("_cuts", lambda c: c < F.col("value")))
    ).drop("_cuts")
    per_chunk = ranged.groupBy(*by, "_chunk").agg(
        F.sum("n_ref").alias("_cr"), F.sum("n_cur").alias("_cc"), F.min("value").alias("_first")
    )
    order = Window.partitionBy(*by).orderBy("_chunk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_chunk.select(
        *by,
        "_chunk",
        F.coalesce(F.sum("_cr").over(before), F.lit(0)).alias("_off_r"),
        F.coalesce(F.sum("_cc").over(before), F.lit(0)).alias("_off_c"),
        F.sum("_cr").over(whole).alias("_tot_r"),
        F.sum("_cc").over(whole).alias("_tot_c"),
        F.lead("_first").over(order).alias("_next_first"),
    )
    inner = Window.partitionBy(*by, "_chunk").orderBy("value")
    running = inner.rowsBetween(Window.unboundedPreceding, 0)
    # One row per (group, chunk): bounded by the number of chunks.
    joined = ranged.join(F.broadcast(offsets), [*by, "_chunk"])
    nxt = F.coalesce(F.lead("value").over(inner), F.col("_next_first"))
    cdf = joined.select(
        *by,
        F.try_divide(F.sum("n_ref").over(running) + F.col("_off_r"), F.col("_tot_r")).alias("f_ref"),
        F.try_divide(F.sum("n_cur").over(running) + F.col("_off_c"), F.col("_tot_c")).alias("f_cur"),
        (nxt - F.col("value")).alias("step"),
    )
    return _gaps(cdf, by)


def numeric_drift(labeled: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """KS statistic and p-value, and Wasserstein-1 / baseline std, per numeric feature."""
    spark = labeled.sparkSession
    values = _long(labeled, tuple(features))
    dist = distribution_distances_ranged(values, ["feature_name"])
    sizes = values.groupBy("feature_name").agg(
        F.count(F.when(F.col("window") == "reference", 1)).alias("n_reference"),
        F.count(F.when(F.col("window") == "current", 1)).alias("n_current"),
        F.stddev_pop(F.when(F.col("window") == "reference", F.col("value"))).alias("ref_std"),
    )
    summary = {r["feature_name"]: r for r in sizes.join(dist, "feature_name", "left").collect()}
    rows = []
    for name in features:
        r = summary.get(name)
        n_ref = int(r["n_reference"]) if r else 0
        n_cur = int(r["n_current"]) if r else 0
        ks = r["ks_statistic"] if r and n_ref and n_cur else None
        p = stats.ks_2samp_pvalue(ks, n_ref, n_cur) if ks is not None else None
        std = r["ref_std"] if r else None
        w = r["wasserstein"] if r and n_ref and n_cur else None
        wn = w / std if (w is not None and std) else None
        rows.append((name, n_ref, n_cur, ks, p, wn))
    return spark.createDataFrame(
        rows,
        "feature_name string, n_reference bigint, n_current bigint, ks_statistic double, "
        "ks_pvalue double, wasserstein_norm double",
    )


def categorical_drift(labeled: DataFrame, features=BINARY_FEATURES) -> DataFrame:
    """Two-proportion z-test, chi-square goodness of fit and Jensen-Shannon distance."""
    spark = labeled.sparkSession
    values = _long(labeled, tuple(features))
    counts = values.groupBy("feature_name", "window", "value").count().collect()
    rows = []
    for name in features:
        c = {(r["window"], r["value"]): r["count"] for r in counts if r["feature_name"] == name}
        cats = sorted({v for (_, v) in c})
        ref = [c.get(("reference", v), 0) for v in cats]
        cur = [c.get(("current", v), 0) for v in cats]
        n_ref, n_cur = sum(ref), sum(cur)
        if n_ref == 0 or n_cur == 0:
            rows.append((name, None, None, None, None, None))
            continue
        x_ref = c.get(("reference", 1.0), 0)
        x_cur = c.get(("current", 1.0), 0)
        p_ref, p_cur = x_ref / n_ref, x_cur / n_cur
        z_p = stats.two_proportion_pvalue(x_ref, n_ref, x_cur, n_cur)
        chi_p = stats.chi2_goodness_pvalue(cur, [x / n_ref for x in ref])
        js = stats.jensen_shannon_distance([x / n_ref for x in ref], [x / n_cur for x in cur])
        rows.append((name, p_ref, p_cur, z_p, chi_p, js))
    return spark.createDataFrame(
        rows,
        "feature_name string, p_ref double, p_cur double, z_pvalue double, chi2_pvalue double, js_distance double",
    )


def psi_drift(labeled: DataFrame, features=NUMERIC_FEATURES, cfg: DriftConfig = DriftConfig()) -> DataFrame:
    """Population stability index over equal-width baseline bins."""
    values = _long(labeled, tuple(features))
    edges = values.filter(F.col("window") == "reference").groupBy("feature_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    bins = cfg.psi_bins
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw_bin = F.floor((F.col("value") - F.col("lo")) / width).cast("int")
    bin_col = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.greatest(F.lit(0), raw_bin))
    )
    # One row per feature: a size-bounded broadcast.
    binned = values.join(F.broadcast(edges), "feature_name").withColumn("bin", bin_col)
    per_bin = binned.groupBy("feature_name", "bin").agg(
        F.count(F.when(F.col("window") == "reference", 1)).alias("r"),
        F.count(F.when(F.col("window") == "current", 1)).alias("c"),
    )
    whole = Window.partitionBy("feature_name")
    floor = F.lit(cfg.psi_floor)
    r = F.greatest(F.col("r") / F.sum("r").over(whole), floor)
    c = F.greatest(F.col("c") / F.sum("c").over(whole), floor)
    terms = per_bin.select("feature_name", ((c - r) * F.log(c / r)).alias("t"))
    return terms.groupBy("feature_name").agg(F.sum("t").alias("psi"))


def _quartiles(counts: DataFrame, by: list[str], chunks: int | None = None) -> DataFrame:
    """Linearly interpolated q25, q50 and q75 per group of distinct ``value``s with their ``n``.

    The values are cut into chunks at approximate quantiles; a value's ranks
    follow from running counts inside its chunk and the totals of earlier
    chunks, so no task holds all values of a group.
    """
    chunks = chunks or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = counts.groupBy(*by).agg(
        F.percentile_approx("value", [i / chunks for i in range(1, chunks)] or [0.5], 10_000).alias("_cuts")
    )
    # One row per group, then one per (group, chunk): size-bounded broadcasts.
    ranged = counts.join(F.broadcast(cuts), by).withColumn(
        "_chunk", F.size(F.filter("_cuts", lambda c: c < F.col("value")))
    ).drop("_cuts")
    order = Window.partitionBy(*by).orderBy("_chunk")
    totals = ranged.groupBy(*by, "_chunk").agg(F.sum("n").alias("_c"))
    offsets = totals.select(
        *by,
        "_chunk",
        F.coalesce(F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(*by)).alias("_all"),
    )
    running = Window.partitionBy(*by, "_chunk").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranks = ranged.join(F.broadcast(offsets), [*by, "_chunk"]).withColumn(
        "_end", F.sum("n").over(running) + F.col("_before")
    )

    def at(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("n")), F.col("value")))

    quartiles = []
    for q in (0.25, 0.5, 0.75):
        position = (F.col("_all") - 1) * F.lit(q)
        low, high = at(F.floor(position)), at(F.ceil(position))
        share = F.max(position - F.floor(position))
        quartiles.append((low * (F.lit(1.0) - share) + high * share).alias(f"q{int(q * 100)}"))
    return ranks.groupBy(*by).agg(*quartiles)


def quality_profile(labeled: DataFrame, columns=("quantity_sold", "revenue", "is_promotion")) -> DataFrame:
    """Per (window, column): counts, null rate, distinct values, range, moments, quartiles."""
    by = ["window", "column_name"]
    cols = [F.col(c).cast("double").alias(c) for c in columns]
    long = labeled.select("window", *cols).unpivot(["window"], list(columns), "column_name", "value")
    v = F.col("value")
    n = F.count(F.lit(1))
    moments = long.groupBy(*by).agg(
        n.alias("n_rows"),
        ((n - F.count(v)) / n).alias("null_rate"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
    )
    counts = long.filter(v.isNotNull()).groupBy(*by, "value").agg(n.alias("n"))
    distinct = counts.groupBy(*by).agg(n.alias("n_distinct"))
    return moments.join(distinct, by, "left").join(_quartiles(counts, by), by, "left").select(
        *by,
        "n_rows",
        "null_rate",
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        "min",
        "max",
        "mean",
        "std",
        "q25",
        "q50",
        "q75",
    )


def drift_report(labeled: DataFrame, cfg: DriftConfig = DriftConfig()) -> DataFrame:
    """One verdict per feature: a distance for large baselines, a test otherwise."""
    spark = labeled.sparkSession
    num = {r["feature_name"]: r for r in numeric_drift(labeled).collect()}
    cat = {r["feature_name"]: r for r in categorical_drift(labeled).collect()}
    ref_sizes = (
        _long(labeled, NUMERIC_FEATURES + BINARY_FEATURES)
        .filter(F.col("window") == "reference")
        .groupBy("feature_name")
        .count()
        .collect()
    )
    n_ref = {r["feature_name"]: r["count"] for r in ref_sizes}
    rows = []
    for name in NUMERIC_FEATURES + BINARY_FEATURES:
        large = n_ref.get(name, 0) > cfg.large_sample
        if name in NUMERIC_FEATURES:
            r = num.get(name)
            if large:
                method, score, thr = "wasserstein", r["wasserstein_norm"] if r else None, cfg.distance_threshold
            else:
                method, score, thr = "ks", r["ks_pvalue"] if r else None, cfg.pvalue_threshold
        else:
            r = cat.get(name)
            if large:
                method, score, thr = "jensenshannon", r["js_distance"] if r else None, cfg.distance_threshold
            else:
                method, score, thr = "z", r["z_pvalue"] if r else None, cfg.pvalue_threshold
        if score is None or (isinstance(score, float) and math.isnan(score)):
            detected = False
        elif method in ("wasserstein", "jensenshannon"):
            detected = score >= thr
        else:
            detected = score < thr
        rows.append((name, method, score, thr, bool(detected)))
    return spark.createDataFrame(
        rows,
        "feature_name string, drift_method string, drift_score double, drift_threshold double, drift_detected boolean",
    )


def drift_alerts(report: DataFrame, cfg: DriftConfig = DriftConfig()) -> DataFrame:
    """A DATA_DRIFT alert per detected feature; HIGH above the severity score."""
    detected = report.filter(F.col("drift_detected"))
    severity = F.when(F.col("drift_score") > F.lit(cfg.high_severity_score), F.lit("HIGH")).otherwise(
        F.lit("MEDIUM")
    )
    message = F.format_string(
        "Drift detected: '%s' (score=%.4f, method=%s)", F.col("feature_name"), F.col("drift_score"), F.col("drift_method")
    )
    details = F.to_json(F.struct(F.col("feature_name").alias("feature"), F.col("drift_score")))
    return detected.select(
        "feature_name",
        F.lit("DATA_DRIFT").alias("alert_type"),
        severity.alias("severity"),
        message.alias("message"),
        details.alias("metric_details"),
        F.lit(False).alias("acknowledged"),
    )


def binned_numeric_drift(labeled: DataFrame, feature: str = "quantity_sold") -> DataFrame:
    """KS statistic per series between the windows.

    Each series' windows hold at most ref + cur days of rows, so the
    distinct-value window per series is small; the statistic is exact (well
    inside the 0.02 tolerance the panel report allows).
    """
    keyed = labeled.withColumn("tenant_id", tenant_or_default())
    keys = ["tenant_id", "product_id", "store_id"]
    values = keyed.select(*keys, "window", F.col(feature).cast("double").alias("value")).filter(
        F.col("value").isNotNull()
    )
    sizes = values.groupBy(*keys).agg(
        F.count(F.when(F.col("window") == "reference", 1)).alias("n_reference"),
        F.count(F.when(F.col("window") == "current", 1)).alias("n_current"),
    ).filter((F.col("n_reference") > 0) & (F.col("n_current") > 0))
    dist = distribution_distances(values, keys)
    return sizes.join(dist, keys).select(*keys, "n_reference", "n_current", "ks_statistic")


def drift_rows(
    report: DataFrame,
    model_id: int,
    as_of: dt.date | str,
    checked_at,
    cfg: DriftConfig = DriftConfig(),
) -> DataFrame:
    """``drift_metrics`` rows for a report, with both windows as instant ranges."""
    b = window_bounds(as_of, cfg)

    def instant(d: dt.date):
        return F.timestamp_seconds(F.lit((d - dt.date(1970, 1, 1)).days * 86400))

    def rng(name: str):
        s, e = b[name]
        return F.struct(instant(s).alias("start"), instant(e + dt.timedelta(days=1)).alias("end"))

    return report.select(
        F.xxhash64(F.lit(model_id), F.lit(str(as_of)), "feature_name").alias("drift_id"),
        F.lit("default").alias("tenant_id"),
        F.lit(model_id).cast("long").alias("model_id"),
        checked_at.alias("check_timestamp"),
        rng("reference").alias("reference_window"),
        rng("current").alias("current_window"),
        "feature_name",
        "drift_method",
        "drift_score",
        "drift_threshold",
        "drift_detected",
    )
