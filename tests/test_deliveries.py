"""Applied deliveries kept as ranges of offsets."""

import random

from tempora.streaming import deliveries


def test_ranges_tell_every_redelivery(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "BLOCK", 50)
    draw = random.Random(2)
    applied, seen = set(), None
    for batch in range(4):
        # Mostly the next offsets of two stream partitions, some skipped, and redeliveries of any age.
        new = {(p, o) for p in (0, 1) for o in range(batch * 100, batch * 100 + 100) if o % 41}
        again = set(draw.sample(sorted(applied), min(len(applied), 30)))
        rows = spark.createDataFrame(sorted(new | again), "stream_partition int, stream_offset long")
        fresh = rows if seen is None else deliveries.not_in(rows, seen)
        assert {tuple(r) for r in fresh.collect()} == new
        applied |= new
        ranges = deliveries.merged(fresh, seen).collect()
        assert {(r.stream_partition, o) for r in ranges for o in range(r.low, r.high + 1)} == applied
        assert sum(r.high - r.low + 1 for r in ranges) == len(applied)
        seen = spark.createDataFrame(ranges)
    assert len(ranges) <= 2 * (400 // 50 + 400 // 41 + 1)


def test_a_replayed_batch_starts_from_the_one_before(spark, tmp_path):
    folder = str(tmp_path / "log")
    assert deliveries.latest_batch(spark, folder, 3) is None
    for batch in (0, 2, 10):
        spark.range(1).write.parquet(f"{folder}/batch_id={batch}")
    assert deliveries.latest_batch(spark, folder, 10) == f"{folder}/batch_id=2"
    assert deliveries.latest_batch(spark, folder, 0) is None
