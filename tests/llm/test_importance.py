"""The draw equals one computed with plain Python sorting and counting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from feedload.llm import importance
from feedload.llm.staging import Staging

SCHEMA = "doc_id long, text string, score string, rank int"


def features(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, percent, least_words):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    every = {row: features(row[1], longest) for row in docs}
    have, want = Counter(bucket(f) for row in docs for f in every[row][1]), Counter(bucket(f) for t in target for f in features(t, longest)[1])
    s, t = sum(have.values()), sum(want.values())
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (s + buckets) / ((have[b] + 1) * (t + buckets))))
    out = []
    for row in docs:
        n, found = every[row]
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"2024:{'' if row[0] is None else row[0]}".encode()).hexdigest()[:8], 16)
        out.append([row[0], n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, r in enumerate(able[: len(able) * percent // 100], 1):
        r[5] = rank
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_python(spark, longest):
    rng = random.Random(1)
    words = ["Alpha", "beta", "GAMMA", "Été", "x1", "日本", "delta", "low", "high", "mid"]
    text = lambda: rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=rng.randint(0, 40)))
    docs = [(i * 7919 - 500_000, text()) for i in range(400)] + [(1, None), (2, ""), (3, "@@@ !"), (None, " ".join(words * 3)), (4, "word " * 30_000)]
    docs += [docs[5], docs[5]]
    target = [text() for _ in range(20)] + ["alpha x1 " * 50, None]
    df = spark.createDataFrame([(*d, None, None) for d in docs], SCHEMA)
    found = importance.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), 30, 10, longest, 50)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(docs, target, longest, 50, 30, 10)


def test_sort_orders_any_numbers_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_ROWS", 37)
    rng = random.Random(2)
    rows = [(rng.randint(-3, 3), rng.choice([None, rng.randint(-(2**63), 2**63 - 1)]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long, c int").repartition(5)
    found = importance.radix_ranked(df, [("a", True), ("b", False)], Staging(spark)).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 501))
    assert [r[:2] for r in map(tuple, found)] == [r[:2] for r in sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0))]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30, None, None)], SCHEMA)
    assert importance.resample(docs.limit(0), docs).collect() == []
    assert [r["rank"] for r in importance.resample(docs, docs.limit(0), percent=100).collect()] == [1]
