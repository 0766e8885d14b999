"""Streams read a landed table whether it is one file or a folder of files."""

import datetime as dt

from tempora.plans import streams

FORECASTS = """forecast_id long, product_id int, target_date date, forecast_date date, horizon_days smallint,
    predicted_qty double, yhat_lower double, yhat_upper double, model_id string, forecast_version string"""


def test_forecasts_in_a_folder_are_published(spark, tmp_path):
    day = dt.date(2025, 1, 1)
    rows = [(i, 7, day, day, 0, 1.5, None, None, "m", None) for i in range(4)]
    spark.createDataFrame(rows, FORECASTS).repartition(2).write.parquet(f"{tmp_path}/forecasts.parquet")
    published = streams.publish_forecasts(spark, str(tmp_path)).collect()
    assert sorted((r["forecast_id"], r["key"]) for r in published) == [(i, "7") for i in range(4)]


def _land_readings(spark, path):
    rows = [("A", None, "2024-01-05 10:00:00", 50.0), ("B", None, "2024-01-05 10:00:00", 70.0), ("A", None, "2024-02-01 00:00:00", 40.0)]
    readings = spark.createDataFrame(rows, "area_code string, area_name string, reading_time string, avg_load_mw double")
    readings.repartition(2).write.parquet(f"{path}/load_readings.parquet")


def test_readings_in_a_folder_enter_the_totals(spark, tmp_path):
    _land_readings(spark, tmp_path)
    totals = streams.stream_load_totals(spark, str(tmp_path)).orderBy("timestamp").collect()
    assert [(r["total_mw"], r["peak_region"], r["peak_mw"]) for r in totals] == [(120.0, "B", 70.0), (40.0, "A", 40.0)]


def test_readings_in_a_folder_enter_the_peaks(spark, tmp_path):
    _land_readings(spark, tmp_path)
    peaks = streams.stream_load_peaks(spark, str(tmp_path)).orderBy("region").collect()
    assert [(r["region"], r["latest_mw"], r["peak_mw"]) for r in peaks] == [("A", 40.0, 50.0), ("B", 70.0, 70.0)]
