"""Language-model scores: exact baseline, valid probabilities, and gain on held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from feedload.llm import queries, suffixtree
from feedload.llm.staging import Staging

TEXTS = [None, "", " \t", "The cat sat", "the  CAT ran\nÉté", "a " * 30_000, "x" * 100_000, "the cat sat", "the cat sat"]


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


@pytest.mark.parametrize("least_share", [4e-6, 0.01])
def test_baseline_is_exact(spark, monkeypatch, least_share):
    monkeypatch.setattr(suffixtree, "LEAST_SHARE", least_share)
    docs = spark.createDataFrame([(i if i < 8 else 7, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n long")
    seen = Counter(w for t in TEXTS[3:6] for w in tokens(t))
    total, space = sum(seen.values()), sum(seen.values()) + len(seen) + 1
    found = sorted(suffixtree.score(docs, docs.where("doc_id between 3 and 5")).collect())
    assert len(found) == len(TEXTS)
    for r, text in zip(found, TEXTS):
        words = tokens(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / space) for w in words), rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_next_byte_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat and the dog ran " * 50)], "doc_id long, text string")
    before = (b"\n\n\n\n\n", b"n the", b"xxxxx", b"d the")
    asked = spark.createDataFrame([(int.from_bytes(c + bytes([b]), "big"),) for c in before for b in range(256)], "key long")
    found = suffixtree.string_logs(suffixtree.corpus_counts(docs).cache(), asked, Staging(spark)).toPandas()
    sums = np.exp(found["log"]).groupby(found["key"] // 256).sum()
    assert len(found) == 1024 and sums.to_list() == pytest.approx([1] * 4, abs=1e-3)


def test_rare_strings_count_wherever_they_are_kept(spark, monkeypatch):
    rows = [(i, f"the cat sat on mat {i % 7} and " * 9 + ("zyqxwv zyqxwv" if i == 3 else "")) for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, "zyqxwv"), (61, "vwxqyz the cot"), (62, None)], "doc_id long, text string")
    scores = lambda: {r.doc_id: r.score for r in suffixtree.score(docs, docs.where("doc_id < 60")).collect()}
    shared = scores()
    for name, value in (("LEAST_SHARE", 0.05), ("SHARED_STRINGS", 20), ("PART_STRINGS", 50)):
        monkeypatch.setattr(suffixtree, name, value)
        assert scores() == pytest.approx(shared, rel=1e-5)


def test_held_out_texts_score_above_the_baseline(spark, data_root):
    found = queries.document_scores(spark, f"{data_root}/sf0.1").where("held_out").toPandas()
    assert found["score"].sum() > found["base_score"].sum()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = suffixtree.score(docs, docs.limit(0)).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0) and row.score < 0
    assert suffixtree.score(docs.limit(0), docs).collect() == []
