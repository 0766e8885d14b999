"""Drift of every day from merged daily summaries, against exact distributions."""

import datetime as dt

import numpy as np

from tempora.operators import drift_history as history

FIRST = dt.date(2024, 1, 1)


def _exact(values, day):
    ages = np.array([(day - d).days for d, _ in values])
    sold = np.array([v for _, v in values], float)
    known = ~np.isnan(sold)
    current = np.sort(sold[known & (ages >= 0) & (ages <= 30)])
    reference = np.sort(sold[known & (ages >= 31) & (ages <= 120)])
    if min(len(current), len(reference)) < 30:
        return None
    at = np.concatenate([current, reference])
    shares = [np.searchsorted(w, at, "right") / len(w) for w in (current, reference)]
    return len(reference), len(current), np.abs(shares[0] - shares[1]).max()


def test_each_day_equals_the_exact_statistic(spark):
    random = np.random.default_rng(3)
    rows = []
    for i in range(170):
        if i % 11 == 0 or 60 <= i < 75:  # days without sales
            continue
        day = FIRST + dt.timedelta(days=i)
        amounts = random.gamma(2, 10 + i / 4, 60)
        rows += [(day, float(a), float(round(a)) if a > 15 else None) for a in amounts]
    rows += rows[:100]  # repeated rows count
    actuals = spark.createDataFrame(rows, "date date, quantity_sold double, revenue double")
    last = max(r[0] for r in rows)
    windows = history.window_summaries(history.daily_summaries(actuals), FIRST, last)
    found = {(r["feature_name"], r["day"]): r for r in history.drift_history(windows).collect()}
    expected = {}
    for column, name in ((1, "quantity_sold"), (2, "revenue")):
        values = [(r[0], np.nan if r[column] is None else r[column]) for r in rows]
        for i in range((last - FIRST).days + 1):
            exact = _exact(values, FIRST + dt.timedelta(days=i))
            if exact:
                expected[name, FIRST + dt.timedelta(days=i)] = exact
    assert found.keys() == expected.keys()
    for key, (n_reference, n_current, statistic) in expected.items():
        assert (found[key]["n_reference"], found[key]["n_current"]) == (n_reference, n_current)
        assert abs(found[key]["ks_statistic"] - statistic) < 0.01


def test_no_rows_without_values(spark):
    actuals = spark.createDataFrame([(FIRST, None, None)], "date date, quantity_sold double, revenue double")
    windows = history.window_summaries(history.daily_summaries(actuals), FIRST, FIRST)
    assert history.drift_history(windows).isEmpty()
