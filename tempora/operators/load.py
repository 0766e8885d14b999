"""Grid-load analytics over clean (timestamp, region, demand_mw) rows.

Hourly totals group by timestamp (each group holds one row per region);
per-region windows hold one region's hourly history, bounded by the time
span rather than by the number of regions.  The area dimension is joined
with a plain equi-join so Spark broadcasts it only when its measured size is
below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

Z_SCORES = {0.8: 1.28, 0.9: 1.645, 0.95: 1.96}


def label_regions(load: DataFrame, areas: DataFrame) -> DataFrame:
    """Attach the area name, falling back to the region code."""
    names = areas.select(F.col("area_code").alias("region"), F.col("area_name").alias("_name"))
    return load.join(names, "region", "left").select(
        "timestamp", "region", F.coalesce("_name", "region").alias("region_name"), "demand_mw"
    )


def _peak(demand: Column, region: Column) -> tuple[Column, Column]:
    """(peak region, peak value) over positive loads; ties to the smallest code."""
    positive = demand > F.lit(0)
    order = F.when(positive, F.struct((-demand).alias("d"), region.alias("r")))
    peak_region = F.coalesce(F.min_by(region, order), F.lit(""))
    peak_mw = F.coalesce(F.max(F.when(positive, demand)), F.lit(0.0))
    return peak_region, peak_mw


def load_totals(load: DataFrame) -> DataFrame:
    """System-wide load per hour with the peak region."""
    peak_region, peak_mw = _peak(F.col("demand_mw"), F.col("region"))
    return load.groupBy("timestamp").agg(
        F.round(F.sum("demand_mw"), 1).alias("total_mw"),
        peak_region.alias("peak_region"),
        F.round(peak_mw, 1).alias("peak_mw"),
    )


def load_by_region(load: DataFrame, regions: list[str]) -> DataFrame:
    """One row per hour: a map of every listed region's load (0 if missing) and the total."""
    listed = F.array(*[F.lit(r) for r in regions])
    per_hour = load.filter(F.col("region").isin(regions)).groupBy("timestamp").agg(
        F.map_from_entries(F.collect_list(F.struct("region", "demand_mw"))).alias("_m")
    )
    values = F.transform(listed, lambda r: F.coalesce(F.element_at(F.col("_m"), r), F.lit(0.0)))
    loads = F.map_from_arrays(listed, values)
    return per_hour.select(
        "timestamp",
        loads.alias("loads"),
        F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v).alias("total_mw"),
    )


def load_utilization(load: DataFrame, areas: DataFrame) -> DataFrame:
    """Running peak per region and utilisation of its capacity for every reading."""
    w = Window.partitionBy("region").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    caps = areas.select(F.col("area_code").alias("region"), F.col("capacity_mw").alias("_cap"))
    util = F.when(
        F.col("_cap") > F.lit(0), F.least(F.lit(100.0), F.lit(100.0) * F.col("demand_mw") / F.col("_cap"))
    )
    return load.join(caps, "region", "left").select(
        "timestamp",
        "region",
        "demand_mw",
        F.max("demand_mw").over(w).alias("running_peak_mw"),
        util.alias("utilization_pct"),
    )


def recent_load(load: DataFrame, hours: int = 24, region: str | None = None) -> DataFrame:
    """All regions at the ``hours`` latest timestamps, or one region's latest rows."""
    if not 1 <= hours <= 168:
        raise ValueError("hours must be within 1..168")
    if region is not None:
        return (
            load.filter(F.col("region") == F.lit(region))
            .orderBy(F.col("timestamp").desc())
            .limit(hours)
            .select("timestamp", "region", "demand_mw")
        )
    latest = load.select("timestamp").distinct().orderBy(F.col("timestamp").desc()).limit(hours)
    # At most 168 timestamps: a size-bounded broadcast for the semi-join.
    return load.join(F.broadcast(latest), "timestamp", "left_semi").select("timestamp", "region", "demand_mw")


def forecast_load(load: DataFrame, hours: int = 24, confidence: float = 0.9, history: int = 720) -> DataFrame:
    """Short-term hourly forecast per region: trend line plus hour-of-day profile.

    On each region's last min(history, n) rows (n >= 2), x = 0..m-1:
    forecast(k) = last value + slope * k + hour effect of the target hour;
    bounds are +- z * population std of the residuals around the line.
    """
    if not 1 <= hours <= 48:
        raise ValueError("hours must be within 1..48")
    z = Z_SCORES.get(confidence, 1.645)
    from_end = Window.partitionBy("region").orderBy(F.col("timestamp").desc())
    tail = (
        load.withColumn("_r", F.row_number().over(from_end))
        .filter(F.col("_r") <= F.lit(history))
        .withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy("region")))
        .withColumn("x", (F.col("_m") - F.col("_r")).cast("double"))
        .withColumn("hour", F.hour("timestamp"))
    )
    y, x = F.col("demand_mw"), F.col("x")
    stats = (
        tail.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.regr_slope(y, x).alias("slope"),
            (F.var_pop(y) - F.regr_slope(y, x) * F.covar_pop(x, y)).alias("resid_var"),
            F.max_by(y, F.col("timestamp")).alias("last_mw"),
            F.max("timestamp").alias("last_ts"),
        )
        .filter(F.col("m") >= F.lit(2))
    )
    hourly = tail.groupBy("region", "hour").agg(F.avg(y).alias("_hm"))
    effects = hourly.withColumn(
        "effect", F.col("_hm") - F.avg("_hm").over(Window.partitionBy("region"))
    ).select("region", "hour", "effect")
    steps = stats.select(
        "region",
        "slope",
        "resid_var",
        "last_mw",
        F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("k"),
        "last_ts",
    ).withColumn("timestamp", F.col("last_ts") + F.make_dt_interval(hours=F.col("k")))
    steps = steps.withColumn("hour", F.hour("timestamp"))
    joined = steps.join(effects, ["region", "hour"], "left")
    point = F.col("last_mw") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("k") + F.coalesce(
        F.col("effect"), F.lit(0.0)
    )
    sd = F.sqrt(F.greatest(F.lit(0.0), F.coalesce(F.col("resid_var"), F.lit(0.0))))
    return joined.select(
        "region",
        "timestamp",
        F.round(point, 1).alias("forecast_mw"),
        F.round(point - F.lit(z) * sd, 1).alias("lower_mw"),
        F.round(point + F.lit(z) * sd, 1).alias("upper_mw"),
    )


def electricity_summary(load: DataFrame, areas: DataFrame) -> DataFrame:
    """Latest total, per-area current and peak load, and overall statistics.

    Readings are first reduced to one row per region (sums, counts, peak,
    latest value); the overall figures are then windows over those region
    rows, whose number is bounded by the number of areas, not by the data.
    """
    per_area = load.groupBy("region").agg(
        F.max("demand_mw").alias("peak_mw"),
        F.max("timestamp").alias("_area_last"),
        F.min("timestamp").alias("_area_first"),
        F.max_by("demand_mw", "timestamp").alias("_area_latest_mw"),
        F.sum("demand_mw").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    everywhere = Window.partitionBy()
    overall = per_area.select(
        "*",
        F.max("_area_last").over(everywhere).alias("last_ts"),
        F.min("_area_first").over(everywhere).alias("first_ts"),
        F.round(F.sum("_sum").over(everywhere) / F.sum("_n").over(everywhere), 1).alias("mean_mw"),
        F.round(F.max("peak_mw").over(everywhere), 1).alias("max_mw"),
        F.sum("_n").over(everywhere).alias("n_readings"),
    )
    current = overall.filter(F.col("_area_last") == F.col("last_ts"))
    names = areas.select(F.col("area_code").alias("region"), F.col("area_name").alias("_name"))
    with_names = current.join(names, "region", "left")
    total = F.sum("_area_latest_mw").over(everywhere)
    return with_names.select(
        F.col("region").alias("area_code"),
        F.coalesce("_name", "region").alias("area_name"),
        F.round("_area_latest_mw", 1).alias("current_mw"),
        F.round("peak_mw", 1).alias("peak_mw"),
        F.round(total, 1).alias("latest_total_mw"),
        "mean_mw",
        "max_mw",
        "n_readings",
        "first_ts",
        "last_ts",
    )


NORMALIZE_LOAD_SQL = r"""
WITH p AS (
  SELECT CASE WHEN regexp_full_match(trim(reading_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(replace(trim(reading_time), 'T', ' ') AS TIMESTAMP) END AS timestamp,
         area_code AS region, CASE WHEN isnan(avg_load_mw) THEN NULL ELSE avg_load_mw END AS demand_mw
  FROM load_readings)
SELECT timestamp, region, AVG(DISTINCT demand_mw) AS demand_mw FROM p
WHERE timestamp IS NOT NULL AND region IS NOT NULL AND demand_mw IS NOT NULL
GROUP BY timestamp, region
"""

LABEL_REGIONS_SQL = f"""
WITH n AS ({NORMALIZE_LOAD_SQL})
SELECT n.timestamp, n.region, COALESCE(g.area_name, n.region) AS region_name, n.demand_mw
FROM n LEFT JOIN grid_areas g ON g.area_code = n.region
"""

LOAD_TOTALS_SQL = f"""
WITH n AS ({NORMALIZE_LOAD_SQL})
SELECT timestamp, round(SUM(demand_mw), 1) AS total_mw,
       COALESCE(arg_min(region, (-demand_mw, region)) FILTER (WHERE demand_mw > 0), '') AS peak_region,
       round(COALESCE(MAX(demand_mw) FILTER (WHERE demand_mw > 0), 0), 1) AS peak_mw
FROM n GROUP BY timestamp
"""

LOAD_UTILIZATION_SQL = f"""
WITH n AS ({NORMALIZE_LOAD_SQL})
SELECT n.timestamp, n.region, n.demand_mw,
       MAX(n.demand_mw) OVER (PARTITION BY n.region ORDER BY n.timestamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak_mw,
       CASE WHEN g.capacity_mw > 0 THEN least(100.0, 100.0 * n.demand_mw / g.capacity_mw) END AS utilization_pct
FROM n LEFT JOIN grid_areas g ON g.area_code = n.region
"""

RECENT_LOAD_SQL = f"""
WITH n AS ({NORMALIZE_LOAD_SQL}),
t AS (SELECT DISTINCT timestamp FROM n ORDER BY timestamp DESC LIMIT 24)
SELECT timestamp, region, demand_mw FROM n WHERE timestamp IN (SELECT timestamp FROM t)
"""
