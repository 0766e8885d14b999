import datetime as dt

import pytest
from pyspark.sql import functions as F

from tempora.operators import features as feat


def _series(spark, values, temps=None, start=dt.date(2024, 1, 1)):
    rows = [
        (1, 1, start + dt.timedelta(days=i), v, (temps[i] if temps else None), None)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "product_id int, store_id int, date date, quantity_sold double, temperature double, precipitation double"
    )


def test_rolling_uses_previous_rows_only(spark):
    out = feat.rolling_features(_series(spark, [1.0, 2.0, 3.0, 4.0])).orderBy("date").collect()
    assert [r.rolling_7d_mean for r in out[:3]] == [None, None, None]
    last = out[3]
    assert (last.rolling_7d_mean, last.rolling_7d_std, last.rolling_7d_min, last.rolling_7d_max) == (2.0, 1.0, 1.0, 3.0)


def test_intermittency_worked_example(spark):
    values = [0.0] * 30
    values[5], values[20] = 2.0, 6.0
    out = feat.intermittency_features(_series(spark, values)).orderBy("date").collect()
    assert out[-1].adi_30d == 15.0
    assert out[-1].cv2_30d == pytest.approx(0.25)


def test_intermittency_short_series_is_null(spark):
    out = feat.intermittency_features(_series(spark, [1.0] * 10)).collect()
    assert all(r.adi_30d is None and r.cv2_30d is None for r in out)


def test_calendar_of_2024_01_01(spark):
    r = feat.calendar_features(_series(spark, [1.0])).first()
    assert (r.day_of_week, r.is_month_start, r.date_ordinal) == (0.0, 1.0, 738886.0)
    assert r.is_weekend == 0.0 and r.quarter == 1.0


def test_degree_days(spark):
    out = feat.degree_days(_series(spark, [1.0, 1.0, 1.0], temps=[10.0, 25.0, None])).orderBy("date").collect()
    assert [(r.hdd, r.cdd) for r in out] == [(8.0, 0.0), (0.0, 7.0), (None, None)]


def test_lags_never_cross_series(spark):
    a = _series(spark, [1.0, 2.0])
    b = a.withColumn("product_id", F.lit(2)).withColumn("quantity_sold", F.col("quantity_sold") * 10)
    out = feat.lag_features(a.unionByName(b)).filter("product_id = 2").orderBy("date").collect()
    assert [r.lag_1 for r in out] == [None, 10.0]


def test_all_features_plan_has_one_window_exchange(spark):
    df = _series(spark, [float(i) for i in range(40)])
    plan = feat.all_features(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1


def test_training_matrix_order_and_completeness(spark):
    df = _series(spark, [float(i % 7) for i in range(400)], temps=[15.0] * 400)
    df = df.withColumn("precipitation", F.lit(1.0))
    m = feat.training_matrix(df)
    names = feat.feature_names()
    assert len(names) == 42 and names[0] == "day_of_week" and names[-1] == "date_ordinal"
    rows = m.collect()
    assert len(rows) == 400 - 365
    assert all(len(r.features) == 42 and None not in r.features for r in rows)
