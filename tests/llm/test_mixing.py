"""Rates reach feasible targets; the classifier separates domains; odd rows."""

from __future__ import annotations

import random

import pytest

from feedload.llm import mixing


def test_rates_meet_targets(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        p = [rng.random() ** 4 + 1e-3 for _ in range(3)]
        rows.append((i, rng.randint(0, 500), [x / sum(p) for x in p]))
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>")
    natural = [sum(t * p[k] for _, t, p in rows) for k in range(3)]
    targets = [natural[0] * 1.2, natural[1] * 0.8, natural[2]]
    found = mixing.fit_rates(members, targets).collect()
    assert all(r.rate >= 0 for r in found)
    assert [sum(r.rate * r.tokens * r.posterior[k] for r in found) for k in range(3)] == pytest.approx(targets, rel=0.02)


def test_domains_and_odd_rows(spark):
    rng = random.Random(4)
    text = lambda words: " ".join(rng.choices(words, k=40))
    good, bad = ["river", "stone", "light", "green", "tree"], ["awful", "stupid", "trash", "green", "tree"]
    rows = [(i, text(good if i % 4 else bad), 1.0) for i in range(400)] + [(1000, None, 1.0), (1001, "", 1.0), (1002, "river " * 50_000, 1.0), (1, "river light", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate double")
    labels = spark.createDataFrame([(i, "good" if i % 4 else "toxic") for i in range(0, 400, 3)] + [(5, None), (0, "toxic")], "doc_id long, domain string")
    found = mixing.mix(docs, labels, {"good": 1.0}).collect()
    assert len(found) == len(rows)
    assert all((r.rate > 0.8) == (r.domain == "good") for r in found if r.tokens)
    assert all(r.domain == ("good" if r.doc_id % 4 else "toxic") for r in found if r.doc_id < 400)
    assert {r.rate for r in mixing.mix(docs, labels.limit(0), {"good": 1.0}).collect()} == {1.0}
    assert mixing.mix(docs.limit(0), labels, {"good": 1.0}).collect() == []


def test_a_rare_domain_is_learned_from_all_its_labels(spark):
    rng = random.Random(5)
    common, rare = ["river", "stone", "light", "green"], ["ballad", "sonnet", "stanza", "green"]
    rows = [(i, " ".join(rng.choices(rare if i % 200 == 0 else common, k=30)), "verse" if i % 200 == 0 else ("even", "odd")[i % 2]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found, domains = mixing.domain_posteriors(docs, docs, labelled_rows=40)
    assert domains == ["even", "odd", "verse"]
    likeliest = {r.doc_id: r.posterior.index(max(r.posterior)) for r in found.collect()}
    assert sum((likeliest[i] == 2) == (d == "verse") for i, _, d in rows) >= 3990
