"""Sampled segmentations: exact round trips, the sampling distribution, and stable results."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from feedload.llm import segmentation as seg

TEXTS = [None, "", " ", "a", "the cat  sat\non the mat ", "é ĳ ▁x 😀 \x00 ▁", "x" * 5000, "不是空格" * 300, "word " * 20_000, "the cat  sat\non the mat "]


def test_round_trip_and_distinct_samples(spark):
    rows = [(i if i < 9 else 4, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    model = seg.default_model()
    found = seg.decode(seg.encode(docs, model, samples=3), model).collect()
    assert all(r.text == (TEXTS[r.doc_id] or "") and r.restored for r in found)
    by_doc: dict[int, list] = {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(tuple(r.pieces))
    assert all(len(set(p)) == len(p) for i, p in by_doc.items() if i != 4)
    assert len(by_doc[4]) == 6 and len(set(by_doc[4])) == 3
    # Text 5 can be written in two ways, text 7 in one.
    assert [len(by_doc[i]) for i in (5, 6, 7, 8)] == [2, 3, 1, 3] and by_doc[0] == by_doc[1] == [(by_doc[1][0][0],)]
    assert seg.encode(docs.limit(0), model).collect() == []


def test_draws_follow_the_weights_without_replacement():
    vocab, n = seg.vocabulary(seg.default_model()), 20_000
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(104729)
    draws: tuple[Counter, Counter] = (Counter(), Counter())
    chance = {}
    for _, r, ids, log, _ in seg._encode(vocab, ["hello at"] * n, seeds, 2):
        draws[r][tuple(ids.tolist())] += 1
        chance[tuple(ids.tolist())] = math.exp(log)
    assert abs(sum(chance.values()) - 1) < 1e-3
    for way, p in chance.items():
        second = sum(q * p / (1 - q) for other, q in chance.items() if other != way)
        assert abs(draws[0][way] / n - p) < 0.015 and abs(draws[1][way] / n - second) < 0.015


def test_result_does_not_depend_on_the_batch():
    vocab, texts = seg.vocabulary(seg.default_model()), ["one text here", "and another one", "third"]
    together = [(i, ids.tolist()) for i, _, ids, *_ in seg._encode(vocab, texts, np.array([5, 6, 7], np.uint64), 2)]
    alone = [(i, ids.tolist()) for i in range(3) for _, _, ids, *_ in seg._encode(vocab, [texts[i]], np.array([5 + i], np.uint64), 2)]
    assert sorted(together) == sorted(alone)


def _all_ways(vocab, text: str) -> dict[tuple[int, ...], float]:
    """Every segmentation of a text with its weight's logarithm, by trying each piece at each place."""
    texts = {vocab.text[i]: (int(i), float(score)) for i, score in zip(vocab.ids, vocab.scores) if i >= 0}
    whole = (" " + text).encode()
    starts = [n for n in range(len(whole) + 1) if n == len(whole) or whole[n] & 0xC0 != 0x80]
    ways: dict[int, list] = {len(whole): [((), 0.0)]}
    for n in reversed(starts[:-1]):
        after, found = [e for e in starts if e > n], []
        for e in after:
            if whole[n:e] in texts and b" " not in whole[n + 1 : e]:
                i, score = texts[whole[n:e]]
                found += [((i, *ids), score + w) for ids, w in ways[e]]
        if whole[n : after[0]] not in texts:
            ids_here = tuple(vocab.byte[b] for b in whole[n : after[0]])
            found = [((*ids_here, *ids), w + vocab.byte_score * len(ids_here)) for ids, w in ways[after[0]]] + found
        ways[n] = found
    return dict(ways[0])


def test_all_segmentations_are_found_with_their_chance():
    vocab = seg.vocabulary(seg.default_model())
    for text in ["a", "the mat", "é ĳ 😀x", "hello", "不是 no", ""]:
        ways = _all_ways(vocab, text)
        total = math.log(sum(math.exp(w) for w in ways.values()))
        found = {tuple(ids.tolist()): log for _, _, ids, log, _ in seg._encode(vocab, [text], np.array([9], np.uint64), len(ways) + 3)}
        assert found.keys() == ways.keys()
        assert all(abs(found[k] - (ways[k] - total)) < 1e-3 for k in ways)


def test_pieces_of_long_words_cross_any_place():
    vocab = seg.vocabulary(seg.default_model())
    word, starts = "international" * 40, set()
    for seed in range(20):
        ((_, _, ids, *_),) = seg._encode(vocab, [word], np.array([seed], np.uint64), 1)
        starts.update(np.cumsum([len(vocab.text[i]) for i in ids.tolist()]).tolist())
        assert vocab.decode(ids.tolist()) == word
    assert not set(range(48, len(word), 48)) <= starts
