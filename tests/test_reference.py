"""Jobs against their DuckDB reference SQL, and the full load against the plain-Python load.

Run on the smallest tables and on the odd tables, which hold nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from compare import canon
from feedload.jobs import  profiling
from feedload.plans.load import load_feeds
from feedload.retail import FEEDS
from feedload.sources.store import REJECT_COLUMNS, OdsStore, stored_columns
from reference_load import ReferenceLoad


def _multiset(rows, cols):
    return Counter(tuple(canon(r[c], c) for c in cols) for r in rows)


def test_full_load_equals_day_by_day_reference(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    ref = ReferenceLoad(folder).run()
    store = OdsStore(spark, str(tmp_path))
    load_feeds(spark, folder, store)
    for spec in FEEDS:
        cols = stored_columns(spec)
        got = _multiset([r.asDict() for r in store.read_table(spec).collect()], cols)
        assert got == _multiset(ref.tables[spec.target_table], cols), spec.target_table
    free = {"MALFORMED", "BAD_TYPE", "TOO_LONG", "KEY_CONFLICT"}

    def logged(rows):
        out = []
        for r in rows:
            r = dict(r)
            if r["cd_motif_rejet"] in free:
                r["lb_message_rejet"] = None
            out.append(r)
        return _multiset(out, REJECT_COLUMNS)

    assert logged(r.asDict() for r in store.read_rejects().collect()) == logged(ref.rejects)
    report = store.report([f.name for f in FEEDS], {f.name: f.target_table for f in FEEDS}).collect()
    assert Counter({(r.batch_day, r.feed, r.outcome): r.n for r in report}) == ref.report


def test_approximate_distinct_counts_are_within_ten_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r.feed, r.column_name): r.n_distinct for r in profiling.feed_profiles(spark, folder).collect()}
    approx = profiling.approximate_distinct_profiles(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.feed, r.column_name)]
        assert abs(r.approx_distinct - e) <= 0.1 * e + (1 if e < 1000 else 0), (r.feed, r.column_name, r.approx_distinct, e)
