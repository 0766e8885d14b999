"""A planted shift raises a drift alert; unshifted data does not."""

import datetime as dt

import numpy as np

from tempora.operators import drift

AS_OF = dt.date(2025, 6, 30)


def _actuals(spark, shift: float, n_per_day: int = 40, seed: int = 5):
    # Made-up daily rows for the two drift windows.
    rng = np.random.default_rng(seed)
    rows = []
    for back in range(0, 121):
        d = AS_OF - dt.timedelta(days=back)
        current = back <= 30
        for i in range(n_per_day):
            q = float(rng.normal(100.0 + (shift if current else 0.0), 10.0))
            rows.append((None, 1, i, d, round(q, 2), round(q * 3.0, 2), bool(rng.random() < 0.1)))
    return spark.createDataFrame(
        rows,
        "tenant_id string, product_id int, store_id int, date date, quantity_sold double, revenue double, is_promotion boolean",
    )


def test_planted_shift_raises_alert(spark):
    labeled = drift.label_windows(_actuals(spark, shift=30.0), AS_OF)
    report = {r.feature_name: r for r in drift.drift_report(labeled).collect()}
    assert report["quantity_sold"].drift_method == "wasserstein" and report["quantity_sold"].drift_detected
    alerts = {r.feature_name: r for r in drift.drift_alerts(drift.drift_report(labeled)).collect()}
    assert alerts["quantity_sold"].severity == "HIGH"
    assert alerts["quantity_sold"].message.startswith("Drift detected: 'quantity_sold' (score=")
    assert not report["is_promotion"].drift_detected


def test_no_shift_no_alert(spark):
    labeled = drift.label_windows(_actuals(spark, shift=0.0), AS_OF)
    assert drift.drift_alerts(drift.drift_report(labeled)).count() == 0


def test_windows_and_small_baseline_uses_tests(spark):
    labeled = drift.label_windows(_actuals(spark, shift=0.0, n_per_day=5), AS_OF)
    w = {r.window: r for r in drift.drift_windows(_actuals(spark, 0.0, n_per_day=5), AS_OF).collect()}
    assert (w["current"].start_date, w["current"].end_date) == (dt.date(2025, 5, 31), AS_OF)
    assert (w["reference"].start_date, w["reference"].end_date) == (dt.date(2025, 3, 2), dt.date(2025, 5, 30))
    report = {r.feature_name: r for r in drift.drift_report(labeled).collect()}
    assert report["quantity_sold"].drift_method == "ks" and report["is_promotion"].drift_method == "z"
