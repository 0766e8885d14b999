"""Per-series time-series features for demand models.

All frames count rows (not days) inside one series ordered by date and never
cross into another series.  Every window here uses the same partitioning
(the series key) and order (date), so Catalyst plans all lags and rolling
statistics in one Exchange + Sort + Window stage.

Feature order of the model matrix:
    7 calendar, 6 cyclical, 8 lags, 12 rolling statistics, 2 intermittency,
    up to 6 weather features, then date_ordinal.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from tempora.config import DEGREE_DAY_BASE, SERIES_KEYS, FeatureConfig
from tempora.functions.dates import date_ordinal

CALENDAR = (
    "day_of_week",
    "month",
    "quarter",
    "day_of_year",
    "is_weekend",
    "is_month_start",
    "is_month_end",
)
CYCLICAL = ("dow_sin", "dow_cos", "month_sin", "month_cos", "doy_sin", "doy_cos")
INTERMITTENCY = ("adi_30d", "cv2_30d")


def series_window(keys=SERIES_KEYS, time: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(time)


def lag_names(cfg: FeatureConfig = FeatureConfig()) -> list[str]:
    return [f"lag_{k}" for k in cfg.lags]


def rolling_names(cfg: FeatureConfig = FeatureConfig()) -> list[str]:
    return [f"rolling_{w}d_{s}" for w in cfg.rolling_windows for s in cfg.rolling_stats]


def weather_names(cfg: FeatureConfig = FeatureConfig(), columns=("temperature", "precipitation")) -> list[str]:
    names: list[str] = []
    if "temperature" in columns:
        names += ["hdd", "cdd", "temp_range"]
    if "precipitation" in columns:
        names += [f"precip_{w}d_cum" for w in cfg.precipitation_windows]
    return names


def feature_names(cfg: FeatureConfig = FeatureConfig(), weather=("temperature", "precipitation")) -> list[str]:
    """Model matrix column order."""
    return (
        list(CALENDAR)
        + list(CYCLICAL)
        + lag_names(cfg)
        + rolling_names(cfg)
        + list(INTERMITTENCY)
        + weather_names(cfg, weather)
        + ["date_ordinal"]
    )


# ----------------------------------------------------------------------------
# Column builders
# ----------------------------------------------------------------------------


def calendar_columns(date: Column) -> dict[str, Column]:
    dow = (F.dayofweek(date) + F.lit(5)) % F.lit(7)  # Monday 0 .. Sunday 6
    return {
        "day_of_week": dow.cast("double"),
        "month": F.month(date).cast("double"),
        "quarter": F.quarter(date).cast("double"),
        "day_of_year": F.dayofyear(date).cast("double"),
        "is_weekend": (dow >= F.lit(5)).cast("double"),
        "is_month_start": (F.dayofmonth(date) == F.lit(1)).cast("double"),
        "is_month_end": (date == F.last_day(date)).cast("double"),
        "date_ordinal": date_ordinal(date).cast("double"),
    }


def cyclical_columns(date: Column) -> dict[str, Column]:
    cal = calendar_columns(date)
    two_pi = F.lit(2 * math.pi)
    out = {}
    for name, source, period in (
        ("dow", "day_of_week", 7.0),
        ("month", "month", 12.0),
        ("doy", "day_of_year", 365.25),
    ):
        angle = two_pi * cal[source] / F.lit(period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def degree_day_columns(temperature: Column, base: float = DEGREE_DAY_BASE) -> dict[str, Column]:
    # greatest() skips NULL, so guard: a missing temperature stays missing.
    hdd = F.when(temperature.isNotNull(), F.greatest(F.lit(0.0), F.lit(base) - temperature))
    cdd = F.when(temperature.isNotNull(), F.greatest(F.lit(0.0), temperature - F.lit(base)))
    return {"hdd": hdd, "cdd": cdd}


def lag_columns(y: Column, w: WindowSpec, cfg: FeatureConfig = FeatureConfig()) -> dict[str, Column]:
    return {f"lag_{k}": F.lag(y, k).over(w).cast("double") for k in cfg.lags}


def rolling_columns(y: Column, w: WindowSpec, cfg: FeatureConfig = FeatureConfig()) -> dict[str, Column]:
    """Mean, sample std, min, max of the previous ``w`` rows (current excluded)."""
    out = {}
    for size in cfg.rolling_windows:
        frame = w.rowsBetween(-size, -1)
        enough = F.count(y).over(frame) >= F.lit(max(1, size // 2))
        stats = {
            "mean": F.avg(y).over(frame),
            "std": F.stddev_samp(y).over(frame),
            "min": F.min(y).over(frame),
            "max": F.max(y).over(frame),
        }
        for stat in cfg.rolling_stats:
            out[f"rolling_{size}d_{stat}"] = F.when(enough, stats[stat]).cast("double")
    return out


def intermittency_columns(
    y: Column, w: WindowSpec, keys=SERIES_KEYS, cfg: FeatureConfig = FeatureConfig(), include_current: bool = True
) -> dict[str, Column]:
    """ADI and CV^2 over the last ``window`` rows.

    The frame includes the current row by default; models that must not see
    the value being predicted pass ``include_current=False``.
    """
    size = cfg.intermittency_window
    frame = w.rowsBetween(-(size - 1), 0) if include_current else w.rowsBetween(-size, -1)
    positive = F.when(y > F.lit(0), y)
    n_rows = F.count(F.lit(1)).over(frame)
    n_pos = F.count(positive).over(frame)
    mean_pos = F.avg(positive).over(frame)
    var_pos = F.var_pop(positive).over(frame)
    series_rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    long_enough = series_rows >= F.lit(size)
    adi = F.when(n_pos >= 2, n_rows / n_pos).otherwise(F.lit(1.0))
    cv2 = F.when(n_pos >= 2, var_pos / (mean_pos * mean_pos)).otherwise(F.lit(0.0))
    return {
        "adi_30d": F.when(long_enough, adi).cast("double"),
        "cv2_30d": F.when(long_enough, cv2).cast("double"),
    }


def weather_columns(df: DataFrame, w: WindowSpec, cfg: FeatureConfig = FeatureConfig()) -> dict[str, Column]:
    out: dict[str, Column] = {}
    if "temperature" in df.columns:
        t = F.col("temperature")
        out.update(degree_day_columns(t))
        frame = w.rowsBetween(-(cfg.temperature_window - 1), 0)
        out["temp_range"] = F.when(
            F.count(t).over(frame) >= F.lit(cfg.temperature_min_values),
            F.max(t).over(frame) - F.min(t).over(frame),
        )
    if "precipitation" in df.columns:
        p = F.col("precipitation")
        for size in cfg.precipitation_windows:
            frame = w.rowsBetween(-(size - 1), 0)
            out[f"precip_{size}d_cum"] = F.when(
                F.count(p).over(frame) >= F.lit(max(1, size // 2)), F.sum(p).over(frame)
            )
    return out


# ----------------------------------------------------------------------------
# DataFrame operators
# ----------------------------------------------------------------------------


def _with(df: DataFrame, cols: dict[str, Column], keys=SERIES_KEYS) -> DataFrame:
    return df.select(*keys, "date", *[c.alias(n) for n, c in cols.items()])


def lag_features(df: DataFrame, target: str = "quantity_sold", keys=SERIES_KEYS, cfg=FeatureConfig()) -> DataFrame:
    return _with(df, lag_columns(F.col(target), series_window(keys), cfg), keys)


def rolling_features(df: DataFrame, target: str = "quantity_sold", keys=SERIES_KEYS, cfg=FeatureConfig()) -> DataFrame:
    return _with(df, rolling_columns(F.col(target), series_window(keys), cfg), keys)


def intermittency_features(
    df: DataFrame, target: str = "quantity_sold", keys=SERIES_KEYS, cfg=FeatureConfig()
) -> DataFrame:
    return _with(df, intermittency_columns(F.col(target), series_window(keys), keys, cfg), keys)


def temperature_range(df: DataFrame, keys=SERIES_KEYS, cfg=FeatureConfig()) -> DataFrame:
    cols = weather_columns(df.select(*keys, "date", "temperature"), series_window(keys), cfg)
    return _with(df, {"temp_range": cols["temp_range"]}, keys)


def precipitation_totals(df: DataFrame, keys=SERIES_KEYS, cfg=FeatureConfig()) -> DataFrame:
    cols = weather_columns(df.select(*keys, "date", "precipitation"), series_window(keys), cfg)
    return _with(df, {k: v for k, v in cols.items() if k.startswith("precip_")}, keys)


def calendar_features(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return _with(df, calendar_columns(F.col("date")), keys)


def cyclical_features(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return _with(df, cyclical_columns(F.col("date")), keys)


def degree_days(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    return _with(df, degree_day_columns(F.col("temperature")), keys)


def all_features(
    df: DataFrame, target: str = "quantity_sold", keys=SERIES_KEYS, cfg: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Every feature column beside the keys, date and ``target`` (one window stage)."""
    w = series_window(keys)
    y = F.col(target)
    cols: dict[str, Column] = {}
    cal = calendar_columns(F.col("date"))
    cols.update({k: cal[k] for k in CALENDAR})
    cols.update(cyclical_columns(F.col("date")))
    cols.update(lag_columns(y, w, cfg))
    cols.update(rolling_columns(y, w, cfg))
    cols.update(intermittency_columns(y, w, keys, cfg))
    cols.update(weather_columns(df, w, cfg))
    cols["date_ordinal"] = cal["date_ordinal"]
    return df.select(*keys, "date", y.cast("double").alias("target"), *[c.alias(n) for n, c in cols.items()])


def present_weather(df: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in ("temperature", "precipitation") if c in df.columns)


def _complete(names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


def training_matrix(df: DataFrame, keys=SERIES_KEYS, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Complete feature rows as an ordered array of doubles plus the target."""
    names = feature_names(cfg, present_weather(df))
    feats = all_features(df, keys=keys, cfg=cfg)
    return feats.filter(_complete(names + ["target"])).select(
        *keys, "date", F.array(*[F.col(n) for n in names]).alias("features"), "target"
    )


def scoring_matrix(
    df: DataFrame, feature_list: list[str] | None = None, keys=SERIES_KEYS, cfg: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """All rows with the fitted feature list in fitted order; missing values are 0."""
    names = feature_list or feature_names(cfg)
    feats = all_features(df, keys=keys, cfg=cfg)
    present = set(feats.columns)
    arr = F.array(
        *[F.coalesce(F.col(n), F.lit(0.0)) if n in present else F.lit(0.0) for n in names]
    )
    return feats.select(*keys, "date", arr.alias("features"), "target")


def sequence_windows(matrix: DataFrame, length: int = 60, keys=SERIES_KEYS) -> DataFrame:
    """Look-back tensor of the current and up to ``length`` - 1 earlier feature rows."""
    w = series_window(keys).rowsBetween(-(length - 1), 0)
    window = F.collect_list(F.col("features").cast("array<float>")).over(w)
    return matrix.select(
        *keys,
        "date",
        window.alias("window"),
        F.size(window).cast("int").alias("n_steps"),
        "target",
    ).withColumn("n_steps", F.size("window").cast("int"))


def correlated_pairs(matrix: DataFrame, names: list[str], limit: float = 0.95) -> list[tuple[str, str, float]]:
    """(feature, earliest partner, r) for features nearly collinear with an earlier one.

    MLlib computes the whole Pearson matrix in one distributed tree
    aggregate of the Gramian; only the features x features matrix reaches
    the driver, whatever the number of rows.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation

    vectors = matrix.select(array_to_vector("features").alias("v"))
    corr = Correlation.corr(vectors, "v", "pearson").first()[0].toArray()
    found = []
    for j in range(len(names)):
        for i in range(j):
            r = float(corr[i, j])
            if not math.isnan(r) and abs(r) > limit:
                found.append((names[j], names[i], float(r)))
                break
    return found


# DuckDB SQL of the single-column-family feature queries over clean sales rows
# (``{clean}`` is replaced by the clean-rows query of the sales source).
_W = "PARTITION BY product_id, store_id ORDER BY date"

LAG_FEATURES_SQL_TEMPLATE = (
    "WITH s AS ({clean}) SELECT product_id, store_id, date, "
    + ", ".join(f"LAG(quantity_sold, {k}) OVER ({_W}) AS lag_{k}" for k in (1, 2, 3, 7, 14, 30, 90, 365))
    + " FROM s"
)

ROLLING_FEATURES_SQL_TEMPLATE = (
    "WITH s AS ({clean}) SELECT product_id, store_id, date, "
    + ", ".join(
        f"CASE WHEN COUNT(quantity_sold) OVER ({_W} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) >= {max(1, w // 2)} "
        f"THEN {fn}(quantity_sold) OVER ({_W} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) END AS rolling_{w}d_{st}"
        for w in (7, 14, 30)
        for st, fn in (("mean", "AVG"), ("std", "STDDEV_SAMP"), ("min", "MIN"), ("max", "MAX"))
    )
    + " FROM s"
)

INTERMITTENCY_FEATURES_SQL_TEMPLATE = f"""
WITH s AS ({{clean}}),
f AS (SELECT product_id, store_id, date,
        COUNT(*) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n,
        COUNT(CASE WHEN quantity_sold > 0 THEN 1 END) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS np,
        AVG(CASE WHEN quantity_sold > 0 THEN quantity_sold END) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mp,
        VAR_POP(CASE WHEN quantity_sold > 0 THEN quantity_sold END) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS vp,
        COUNT(*) OVER (PARTITION BY product_id, store_id) AS total
      FROM s)
SELECT product_id, store_id, date,
       CASE WHEN total >= 30 THEN CASE WHEN np >= 2 THEN n / np ELSE 1.0 END END AS adi_30d,
       CASE WHEN total >= 30 THEN CASE WHEN np >= 2 THEN vp / (mp * mp) ELSE 0.0 END END AS cv2_30d
FROM f
"""

TEMPERATURE_RANGE_SQL_TEMPLATE = f"""
WITH s AS ({{clean}})
SELECT product_id, store_id, date,
  CASE WHEN COUNT(temperature) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) >= 3
       THEN MAX(temperature) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
          - MIN(temperature) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS temp_range
FROM s
"""

PRECIPITATION_TOTALS_SQL_TEMPLATE = (
    "WITH s AS ({clean}) SELECT product_id, store_id, date, "
    + ", ".join(
        f"CASE WHEN COUNT(precipitation) OVER ({_W} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW) >= {max(1, w // 2)} "
        f"THEN SUM(precipitation) OVER ({_W} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW) END AS precip_{w}d_cum"
        for w in (7, 14, 30)
    )
    + " FROM s"
)

CALENDAR_FEATURES_SQL_TEMPLATE = """
WITH s AS ({clean})
SELECT product_id, store_id, date,
       (isodow(date) - 1)::DOUBLE AS day_of_week, month(date)::DOUBLE AS month,
       quarter(date)::DOUBLE AS quarter, dayofyear(date)::DOUBLE AS day_of_year,
       (isodow(date) >= 6)::INT::DOUBLE AS is_weekend, (day(date) = 1)::INT::DOUBLE AS is_month_start,
       (date = last_day(date))::INT::DOUBLE AS is_month_end,
       (date - DATE '0001-01-01' + 1)::DOUBLE AS date_ordinal
FROM s
"""

CYCLICAL_FEATURES_SQL_TEMPLATE = """
WITH s AS ({clean})
SELECT product_id, store_id, date,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos
FROM s
"""

DEGREE_DAYS_SQL_TEMPLATE = """
WITH s AS ({clean})
SELECT product_id, store_id, date,
       CASE WHEN temperature IS NOT NULL THEN greatest(0.0, 18.0 - temperature) END AS hdd,
       CASE WHEN temperature IS NOT NULL THEN greatest(0.0, temperature - 18.0) END AS cdd
FROM s
"""
