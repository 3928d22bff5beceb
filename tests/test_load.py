"""Load rules on small feeds built by the tests: history, changes, orphans, facts, reruns, stops."""

# Every feed record in these tests is made up for the test: codes, names, cities and prices.

from __future__ import annotations

import json
from pathlib import Path

import pytest
from feedload.plans.load import load_feeds
from feedload.retail import CLIENT, FEEDS, TYPE_CLIENT
from feedload.sources.store import OdsStore


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def _report(store, feeds):
    rep = store.report([f.name for f in feeds], {f.name: f.target_table for f in feeds})
    return {(r.batch_day.day, r.feed, r.outcome): r.n for r in rep.collect()}


def _runs(root, part):
    """(run, feed) of all files in a part of a store."""
    return {f.parts[-3:-1] for f in Path(root, part).rglob("*.parquet")}


def test_day_by_day_equals_all_days_at_once(spark, small, tmp_path):
    feeds = [TYPE_CLIENT, CLIENT]
    once = OdsStore(spark, f"{tmp_path}/once")
    load_feeds(spark, small, once, feeds=feeds)
    daily = OdsStore(spark, f"{tmp_path}/daily")
    days = sorted({r.batch_day for r in spark.read.parquet(f"{small}/feed_client.parquet").select("batch_day").distinct().collect()})
    for d in days:
        load_feeds(spark, small, daily, days=[d], feeds=feeds)
    daily = OdsStore(spark, daily.root)
    cols = once.read_dimension(CLIENT).columns
    assert _rows(daily.read_dimension(CLIENT), *cols) == _rows(once.read_dimension(CLIENT), *cols)
    assert _report(daily, feeds) == _report(once, feeds)


def _everything(spark, root):
    """All that a store holds: tables, reject log and report."""
    store = OdsStore(spark, root)
    tables = [_rows(store.read_table(s), *store.read_table(s).columns) for s in FEEDS]
    rejects = store.read_rejects()
    return [*tables, _rows(rejects, *rejects.columns), _report(store, FEEDS)]
