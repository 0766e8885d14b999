"""Tiers and clusters of series against a calculation by hand."""

import os
from collections import defaultdict

import numpy as np
import pytest

from tempora.operators.segmentation import SHAPE, cluster_centres, segment_series


@pytest.fixture(scope="module")
def actuals(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "actuals.parquet"))


def test_segments_equal_a_calculation_by_hand(actuals):
    days, revenue = defaultdict(lambda: defaultdict(float)), defaultdict(int)
    for r in actuals.collect():
        key = r.product_id, r.store_id
        days[key][r.date] += float(r.quantity_sold)
        revenue[key] += r.revenue or 0
    rows = {(r.product_id, r.store_id): r for r in segment_series(actuals).collect()}
    assert set(rows) == set(days)
    before, total = 0, sum(revenue.values())
    for key in sorted(days, key=lambda k: (-revenue[k], k)):
        row, y = rows[key], np.array([*days[key].values()])
        weekday = np.array([d.weekday() for d in days[key]])
        usual = np.array([y[weekday == d].mean() for d in weekday])
        sold = y[y > 0]
        assert row.revenue == revenue[key]
        assert row.tier == ("individual" if before * 10 < total * 8 else "pooled")
        assert (row.cluster is None) == (row.tier == "individual")
        assert row.adi == pytest.approx(len(y) / max(len(sold), 1))
        assert row.cv2 == pytest.approx(sold.var() / sold.mean() ** 2 if len(sold) else 0)
        assert row.weekly_strength == pytest.approx(usual.var() / y.var() if y.var() else 0)
        before += revenue[key]

    pooled = [r for r in rows.values() if r.tier == "pooled"]
    points = np.array([[r[c] for c in SHAPE] for r in pooled])
    points = points / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    own = np.array([r.cluster for r in pooled])
    k = min(5, len(np.unique(points, axis=0)))
    assert sorted(set(own)) == list(range(k))
    means = np.array([points[own == c].mean(axis=0) for c in range(k)])
    nearest = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == own).mean() >= 0.99


def test_no_cluster_is_empty(spark):
    # Made-up points: nearly all alike, so that centres drawn by chance would share one place.
    points = [[0.0, 0.0]] * 300 + [[5.0, 0.0], [0.0, 5.0], [9.0, 9.0]]
    centres = cluster_centres(spark.createDataFrame([(p,) for p in points], "point array<double>"), 5)
    assert sorted(map(tuple, centres.tolist())) == sorted({tuple(p) for p in points})


def test_empty_and_single_series(spark, actuals):
    assert segment_series(actuals.where("product_id < 0")).count() == 0
    one = actuals.where("product_id = 999 AND store_id = 1")
    assert [(r.tier, r.cluster) for r in segment_series(one).collect()] == [("individual", None)]
