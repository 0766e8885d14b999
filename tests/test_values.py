"""Values of feature, drift and filing operators against small calculations."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.operators import drift, features
from tempora.operators.filings import parse_iso_instant

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2024-03-05T10:20Z", "2024-03-05 10:20:00"),
        ("2024-03-05T10:20+02:00", "2024-03-05 08:20:00"),
        ("2024-03-05T10:20", "2024-03-05 10:20:00"),
        ("2024-03-05T10:20:30Z", "2024-03-05 10:20:30"),
        ("2024-03-05", "2024-03-05 00:00:00"),
        ("N/A", None),
    ],
)
def test_iso_times(spark, text, expected):
    found = spark.createDataFrame([(text,)], "t string").select(parse_iso_instant(F.col("t")).cast("string")).first()[0]
    assert found == expected


def test_sequence_windows_hold_the_rows_before(spark):
    rows = [(1, 1, DAY + dt.timedelta(days=i), [float(i), float(-i)], float(i)) for i in range(5)]
    matrix = spark.createDataFrame(rows, "product_id int, store_id int, date date, features array<double>, target double")
    for r in features.sequence_windows(matrix, 3).collect():
        i = int(r.target)
        assert r.window == [[float(j), float(-j)] for j in range(max(0, i - 2), i + 1)]
        assert r.n_steps == min(3, i + 1)


def test_a_feature_is_paired_with_its_earliest_twin(spark):
    draw = np.random.default_rng(1).normal(size=(200, 2))
    rows = [([float(a), float(b), float(2 * a + 1), float(-a)],) for a, b in draw]
    pairs = features.correlated_pairs(spark.createDataFrame(rows, "features array<double>"), ["a", "b", "c", "d"])
    assert [(name, twin, round(r, 9)) for name, twin, r in pairs] == [("c", "a", 1.0), ("d", "a", -1.0)]


def test_drift_statistics(spark):
    reference, current = [1.0, 2.0, 2.0, 3.0, 10.0], [2.0, 4.0, 4.0, 5.0]
    rows = [("reference", v, v > 2) for v in reference] + [("current", v, v > 2) for v in current]
    labeled = spark.createDataFrame(rows, "window string, quantity_sold double, is_promotion boolean")
    found = drift.numeric_drift(labeled, ("quantity_sold",)).first()
    share = lambda sample, x: np.mean(np.array(sample) <= x)
    points = sorted({*reference, *current})
    gaps = [abs(share(reference, x) - share(current, x)) for x in points]
    assert found["ks_statistic"] == pytest.approx(max(gaps))
    promoted = drift.categorical_drift(labeled).first().asDict()
    assert any(v == pytest.approx(2 / 5) for v in promoted.values() if isinstance(v, float))
    assert any(v == pytest.approx(3 / 4) for v in promoted.values() if isinstance(v, float))
