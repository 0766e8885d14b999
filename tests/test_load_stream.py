"""Load monitors over several batches equal the batch operators, and read only what a batch touches."""

from tempora.operators import load as ops
from tempora.sources.load import normalize_load
from tempora.streaming import load as sl

SCHEMA = "area_code string, area_name string, reading_time string, avg_load_mw double"
BATCHES = [
    [("A", None, "", 5.0), (None, None, "2024-01-01 00:00:00", 45.0)],
    [("A", None, "2024-01-05 10:00:00", 50.0), ("B", None, "2024-01-05 10:00:00", 70.0), ("A", None, "bad", 1.0)],
    [("A", None, "2025-03-01 00:00:00", 40.0), ("A", None, "2025-03-01 00:00:00", 40.0)],
    # Over a year late: a revised reading lowers B's peak, and A gets an older hour.
    [("B", None, "2024-01-05T10:00:00", 10.0), ("A", None, "2024-01-01 00:00:00", 45.0)],
]


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_late_and_revised_readings(spark, tmp_path):
    state = sl.LoadMonitorState(str(tmp_path))
    monitor = sl.LoadBatch(state)
    for i, rows in enumerate(BATCHES):
        monitor(spark.createDataFrame(rows, SCHEMA), i)
        monitor(spark.createDataFrame(rows, SCHEMA), i)  # a replay changes nothing
    load = normalize_load(spark.createDataFrame([r for rows in BATCHES for r in rows], SCHEMA))
    totals = ("timestamp", "total_mw", "peak_region", "peak_mw")
    assert _rows(sl.totals_table(spark, state), *totals) == _rows(ops.load_totals(load), *totals)
    peaks = {r["region"]: (str(r["latest_ts"]), r["latest_mw"], r["peak_mw"]) for r in sl.peaks_table(spark, state).collect()}
    assert peaks == {"A": ("2025-03-01 00:00:00", 40.0, 50.0), "B": ("2024-01-05 10:00:00", 40.0, 40.0)}
    updated = spark.read.parquet(f"{state.peak_updates}/batch_id=2")
    assert [r["region"] for r in updated.collect()] == ["A"]


def test_a_batch_reads_only_its_months(spark, tmp_path):
    monitor = sl.LoadBatch(sl.LoadMonitorState(str(tmp_path)))
    for i, rows in enumerate(BATCHES):
        monitor(spark.createDataFrame(rows, SCHEMA), i)
    touched = monitor.touched(spark, 3)
    assert {r["month"] for r in touched.collect()} == {202401}
    scan = touched._jdf.queryExecution().toString().split("PartitionFilters: [")[1]
    assert "month" in scan.split("]")[0]
