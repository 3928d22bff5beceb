"""Leaves, roots and proofs equal those of a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from feedload.llm import manifest

SCHEMA = "doc_id long, source string, n int, text string, leaf string"
COLUMNS = ["doc_id", "source", "n", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]))


def climb(nodes, paths):
    """The last node over ``nodes``; ``paths[i]`` gets the siblings of all leaves under node i."""
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            for leaf in under[i]:
                paths[leaf].append((run[: i % 16], run[i % 16 + 1 :]))
        under = [sum(under[i : i + 16], []) for i in range(0, len(under), 16)]
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def expected(rows, change):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    paths, tops = {}, []
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0], leaf_of(r)))
        paths[name] = [[] for _ in groups[name]]
        tops.append(climb([leaf_of(r) for r in groups[name]], paths[name]))
    above = [[] for _ in names]
    root, out = climb(tops, above), []
    for name, top, over in zip(names, tops, above):
        for row, path in zip(groups[name], paths[name]):
            node = leaf_of(change(row))
            for before, after in path + over:
                node = digest("".join(before) + node + "".join(after))
            proof = digest("".join(h for before, after in path + over for h in before + after))
            out.append((row[0], leaf_of(row), top, root, proof, node, node == root))
    return sorted(out, key=str)


def test_proofs_equal_plain_python(spark):
    rng = random.Random(3)
    sources = ["a"] * 9 + ["é", "Z", "", None, "b"]
    rows = [(i, rng.choice(sources), rng.choice([None, i]), rng.choice(["Text É", "low", "", None]), "x") for i in range(6500)]  # "a" needs several builders
    rows += [(1000 + i, f"only {i}", 1, "One", None) for i in range(30)]
    rows += [rows[0], rows[0], (5, "a", 2, "same id", None), (None, "a", 1, "no id", None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    changed = {"text": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))}
    found = manifest.manifest(df, COLUMNS, "source", "doc_id", changed)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    lower = lambda r: (*r[:3], r[3] and r[3].lower()) if r[0] is not None and r[0] % 5 == 0 else r
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, lower)


def test_nodes_lie_where_their_address_says():
    for leaves in (1, 2, 15, 16, 17, 33, 256, 257, 300, 4095, 4096):
        level, level_nodes = 0, [str(i) for i in range(leaves)]
        log = manifest.build(level_nodes, True)
        while True:
            assert [log[manifest.place(level, i, leaves)] for i in range(len(level_nodes))] == level_nodes
            if len(level_nodes) == 1:
                break
            level, level_nodes = level + 1, [digest("".join(level_nodes[i : i + 16])) for i in range(0, len(level_nodes), 16)]
        assert log[-1] == level_nodes[0]


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    (row,) = manifest.manifest(df, COLUMNS, "source", "doc_id").collect()
    assert row.leaf == row.subroot == row.root == digest("1:1---") and row.verified and row.proof_sha256 == digest("")
    assert manifest.manifest(df.limit(0), COLUMNS, "source", "doc_id").collect() == []
