import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tempora.functions.dates import bucket_start
from tempora.operators import tables

EVENT_SCHEMA = "stream_partition int, stream_offset long, broker_ts timestamp, message_key string, payload string"


def _events(spark, payloads):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, t0 + dt.timedelta(seconds=i), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_monthly_buckets_either_side_of_origin(spark):
    df = spark.createDataFrame([(dt.date(1995, 1, 5),), (dt.date(2024, 3, 15),)], "d date")
    out = [r.b for r in df.select(bucket_start(F.col("d"), 30).alias("b")).collect()]
    assert out == [dt.date(1994, 12, 30), dt.date(2024, 2, 26)]


def test_weekly_buckets_start_on_monday(spark):
    df = spark.range(0, 40).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("d"))
    starts = {r.b for r in df.select(bucket_start(F.col("d"), 7).alias("b")).collect()}
    assert all(b.weekday() == 0 for b in starts)


def test_monthly_resample_fills_empty_months(spark):
    from tempora.operators.rollups import resample

    rows = [(None, 1, 1, dt.date(2024, 1, 5), Decimal("2.00")), (None, 1, 1, dt.date(2024, 1, 20), Decimal("3.00")),
            (None, 1, 1, dt.date(2024, 4, 2), Decimal("1.50"))]
    df = spark.createDataFrame(rows, "tenant_id string, product_id int, store_id int, date date, quantity_sold decimal(12,2)")
    out = [(r.period, r.quantity) for r in resample(df, "month").orderBy("period").collect()]
    assert out == [
        (dt.date(2024, 1, 1), Decimal("5.00")),
        (dt.date(2024, 2, 1), Decimal("0.00")),
        (dt.date(2024, 3, 1), Decimal("0.00")),
        (dt.date(2024, 4, 1), Decimal("1.50")),
    ]


def test_upsert_forecasts_null_version_never_matches(spark):
    schema = (
        "forecast_id long, model_id long, product_id int, store_id int, forecast_date date, target_date date, "
        "horizon_days smallint, predicted_qty decimal(12,2), yhat_lower decimal(12,2), yhat_upper decimal(12,2), "
        "forecast_version string"
    )
    d = dt.date(2025, 1, 1)
    table = spark.createDataFrame(
        [(1, 1, 1, 1, d, d, 0, Decimal("1"), None, None, "a"), (2, 1, 1, 1, d, d, 0, Decimal("1"), None, None, None)],
        schema,
    )
    run = table.drop("forecast_id").withColumn("predicted_qty", F.lit(Decimal("2")).cast("decimal(12,2)"))
    out = tables.upsert_forecasts(table, run).collect()
    assert len(out) == 3
    assert sorted((r.forecast_id or 0, float(r.predicted_qty)) for r in out) == [(0, 2.0), (1, 2.0), (2, 1.0)]
