"""Default parameters of the forecasting, monitoring and dashboard jobs.

Values are frozen dataclasses so a job can take a modified copy with
``dataclasses.replace`` without touching the defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Series key of the sales tables.
SERIES_KEYS: tuple[str, ...] = ("product_id", "store_id")

# Rollup bucket origin: a Monday, so 7-day buckets start on Mondays.
BUCKET_ORIGIN = dt.date(2000, 1, 3)

# Tenant assumed for rows written before tenants existed.
DEFAULT_TENANT = "default"

# Weather columns that may accompany a daily sales file.
WEATHER_COLUMNS: tuple[str, ...] = ("temperature", "precipitation", "humidity", "wind_speed")

# Base temperature (deg C) of heating and cooling degree days.
DEGREE_DAY_BASE = 18.0


@dataclass(frozen=True)
class FeatureConfig:
    """Lag, rolling and intermittency settings of the feature matrix."""

    lags: tuple[int, ...] = (1, 2, 3, 7, 14, 30, 90, 365)
    rolling_windows: tuple[int, ...] = (7, 14, 30)
    rolling_stats: tuple[str, ...] = ("mean", "std", "min", "max")
    intermittency_window: int = 30
    temperature_window: int = 7
    temperature_min_values: int = 3
    precipitation_windows: tuple[int, ...] = (7, 14, 30)


@dataclass(frozen=True)
class SplitConfig:
    train: float = 0.6
    val: float = 0.2


@dataclass(frozen=True)
class TrainingConfig:
    min_rows: int = 365
    min_feature_rows: int = 20
    split: SplitConfig = field(default_factory=SplitConfig)


@dataclass(frozen=True)
class GateThresholds:
    """Promotion gates; None means the metric is not gated."""

    mape: float | None = 15.0
    mpe: float | None = 5.0
    coverage: float | None = 0.85
    r2: float | None = 0.60
    wmape: float | None = None
    rmse: float | None = None


@dataclass(frozen=True)
class DriftConfig:
    reference_days: int = 90
    current_days: int = 30
    min_rows: int = 30
    large_sample: int = 1000
    distance_threshold: float = 0.1
    pvalue_threshold: float = 0.05
    high_severity_score: float = 0.3
    psi_bins: int = 10
    psi_floor: float = 1e-4


@dataclass(frozen=True)
class TrendSeasonalConfig:
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior: float = 0.05
    seasonality_prior: float = 10.0
    weekly_order: int = 3
    yearly_order: int = 10
    # Yearly terms need at least a year of history to be identifiable; the
    # seasonality prior keeps them small when the year is seen only once.
    yearly_min_span_days: int = 365
    mode: str = "multiplicative"
    interval_width: float = 0.95


@dataclass(frozen=True)
class SarimaConfig:
    order: tuple[int, int, int] = (2, 1, 2)
    seasonal_order: tuple[int, int, int, int] = (1, 1, 1, 7)
    with_constant: bool = True


@dataclass(frozen=True)
class BoostingConfig:
    max_iter: int = 500
    step_size: float = 0.05
    max_depth: int = 8
    min_instances_per_node: int = 20
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    seed: int = 42
    early_stop_min_val_rows: int = 10
    patience: int = 50
    batch: int = 10  # trees grown side by side on the same residuals
    checkpoint_batches: int = 10
