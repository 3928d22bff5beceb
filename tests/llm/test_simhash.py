"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from feedload.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component long"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {k: k for k in prints}
    while True:
        closer = {a: min(group[b] for b, y in prints.items() if (x ^ y).bit_count() <= max_bits) for a, x in prints.items()}
        if closer == group:
            return group
        group = closer


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeÉ", k=rng.randint(1, 6)))
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two words", "TWO  words", "x" * 200_000]
    for _ in range(12):
        base = [word() for _ in range(400)]
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(400)] = word()
            texts.append(" ".join(copy))
    texts.append(" ".join(word() for _ in range(60_000)))
    rows = [(i + 5, t, "old", i) for i, t in enumerate(texts)]
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {k: v[0] for k, v in found.items()} == prints
    assert {k: v[1] for k, v in found.items()} == plain_groups(prints, 3)


def test_values_with_many_rows_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 20)
    rng, rows = random.Random(2), []
    for i in range(60):
        words = [f"w{k}" for k in range(600)]
        words[rng.randrange(600)] = f"v{i}"
        rows.append((i, " ".join(words), None, None))
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups({i: plain_fingerprint(t) for i, t, *_ in rows}, 3)


def test_index_finds_every_near_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    prints = np.concatenate([base ^ np.uint64(int(sum(1 << int(b) for b in rng.choice(64, 2, False)))) for _ in range(30)])
    group = rng.integers(0, 3, len(prints))
    found = {tuple(sorted(p)) for a, b in simhash.near_pairs(prints, group, 3) for p in zip(a.tolist(), b.tolist()) if p[0] != p[1]}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert found == {(int(a), int(b)) for a, b in np.argwhere(near & (group[:, None] == group)) if a < b}


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c", None, None), (1, "a b c", None, None), (2, "A b  c", None, None)]
    assert sorted(r.component_id for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()) == [1, 1, 1]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
