"""Shards fit their limit, cover every hash once and split only where needed."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedload.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def test_shards_fit_and_split_only_when_needed(spark, tmp_path):
    rows = [(i, "x" * (i % 50), "old") for i in range(3000)] + [(5000, "y" * 9000, None), (5001, None, None), (5002, "", None)]
    rows += [(7000, "z" * 40, None)] * 200
    docs = spark.createDataFrame(rows, SCHEMA)
    assigned = sharding.assign_shards(docs, F.octet_length("text"), 4000)
    found = assigned.collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes: dict[str, int] = {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + len(r.text or "")
    assert all(r.shard_bytes == sizes[r.shard] and r.shard_fits == (sizes[r.shard] <= 4000) for r in found)
    assert {r.doc_id for r in found if not r.shard_fits} == {5000, 7000}
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    # A bucket was split only when it was too large: two shards with one parent never fit together.
    assert all(n + sizes.get(s[:-1] + "10"[int(s[-1])], 9999) > 4000 for s, n in sizes.items() if s)
    sharding.write_shards(assigned, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(rows)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "abc", None)], SCHEMA)
    assert [tuple(r)[2:] for r in sharding.assign_shards(docs, F.octet_length("text"), 100).collect()] == [("", 3, True)]
    assert sharding.assign_shards(docs.limit(0), F.octet_length("text"), 100).collect() == []
