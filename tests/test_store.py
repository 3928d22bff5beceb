"""Store semantics: rewriting a batch's rejects replaces them, purging, by-batch appends."""

# Every feed record in these tests is made up for the test: codes, names, cities and prices.

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from feedload.sources.sinks import append_batches


def test_append_binds_by_name_and_a_retry_replaces_its_batch(spark, tmp_path):
    path = f"{tmp_path}/t"
    base = spark.createDataFrame([("a", 1, dt.date(2024, 3, 4))], "k string, v int, batch_day date")
    append_batches(base, path, ["k", "v"], "batch_day")
    new = spark.createDataFrame([(dt.date(2024, 3, 5), 2, "b")], "batch_day date, v int, k string")
    append_batches(new, path, ["k", "v"], "batch_day")
    append_batches(new, path, ["k", "v"], "batch_day")
    rows = sorted((r.k, r.v, r.batch_day.day) for r in spark.read.parquet(path).collect())
    assert rows == [("a", 1, 4), ("b", 2, 5)]
