"""Croston's forecast against its recursion, and the statuses that promotion sets."""

import datetime as dt

import pytest

from tempora.operators.demand import intermittent_forecast

SALES = "product_id int, store_id int, date date, quantity_sold double"


def _recursion(values, alpha=0.1):
    size = interval = None
    previous = 0
    for t, y in enumerate(values, 1):
        if y > 0:
            gap = t - previous
            size = y if size is None else size + alpha * (y - size)
            interval = gap if interval is None else interval + alpha * (gap - interval)
            previous = t
    return size, interval


def test_intermittent_forecast_equals_the_recursion(spark):
    series = {
        1: [0.0, 0.0, 5.0, 0.0, 2.0, -1.0, 0.0, 9.0, 0.0],
        2: [3.0, 0.0, 0.0, 4.0],
        3: [0.0, 7.0, 0.0],  # a single sale
        4: [1.0, 2.0, 3.0, 4.0, 0.0],  # sells almost daily
    }
    start = dt.date(2024, 1, 1)
    rows = [(p, 1, start + dt.timedelta(days=i), y) for p, ys in series.items() for i, y in enumerate(ys)]
    rows.append((2, 1, dt.date(2024, 3, 1), None))
    found = {r.product_id: r for r in intermittent_forecast(spark.createDataFrame(rows, SALES)).collect()}
    assert set(found) == {1, 2}
    for product, r in found.items():
        size, interval = _recursion(series[product])
        assert (r.demand_size, r.demand_interval) == pytest.approx((size, interval))
        assert r.predicted == pytest.approx(size / interval)
    assert found[2].last_date == dt.date(2024, 1, 4) and found[2].adi == 2.0
