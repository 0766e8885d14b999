"""Training saves and registers an ensemble; scoring only loads it."""

import datetime as dt

import numpy as np
import pytest

from tempora.operators.registry import next_versions
from tempora.sources.tables import append_new

HISTORY = "product_id int, store_id int, date date, quantity_sold double"


def test_new_versions_follow_the_highest_of_each_name(spark):
    registry = spark.createDataFrame([("a", "v2"), ("a", "v10"), ("b", "draft")], "model_name string, model_version string")
    batch = spark.createDataFrame([("a",), ("b",), ("c",)], "model_name string")
    found = {r.model_name: r.model_version for r in next_versions(registry, batch).collect()}
    assert found == {"a": "v11", "b": "v1", "c": "v1"}


def test_append_keeps_stored_rows_and_skips_known_keys(spark, tmp_path):
    path = str(tmp_path / "table")
    append_new(spark.createDataFrame([(1, "x"), (2, "x")], "id long, v string"), path, "id")
    append_new(spark.createDataFrame([(2, "y"), (3, "y")], "id long, v string"), path, "id")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "x"), (2, "x"), (3, "y")]
