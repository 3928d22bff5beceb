"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from feedload.llm import passages


def plain(texts: list[tuple[int, bytes]], window: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc, data in sorted(texts):
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            piece = data[i : i + window]
            if piece in seen:
                gone[i : i + window] = b"\1" * window
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("cell_segments", [20_000, 3])
def test_equals_brute_force(spark, monkeypatch, cell_segments):
    monkeypatch.setattr(passages, "CELL_SEGMENTS", cell_segments)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(2, 7)))
    shared = [" ".join(word() for _ in range(n)) for n in (14, 25, 40, 200)]
    texts: list[str | None] = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "ab" * 400, "x" * 3000, "x" * 150 + "y" + "x" * 3000]
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(6)]
        text = " ".join(parts)
        texts += [text, text[: rng.randrange(len(text))] + "#" + text[rng.randrange(len(text)) :]]
    texts.append(texts[-1])
    rows = [(i * 3 % 1009, t, "other") for i, t in enumerate(texts)]
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}
    assert len(found) == len(rows) and got == plain([(i, (t or "").encode()) for i, t, _ in rows], 100)


@pytest.mark.parametrize("cell_segments", [20_000, 3])
def test_repeated_rows_and_shared_ids_keep_their_text(spark, monkeypatch, cell_segments):
    monkeypatch.setattr(passages, "CELL_SEGMENTS", cell_segments)
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared, own = words(40), [words(30) for _ in range(6)]
    text = [f"{own[0]} {shared} {own[1]}", f"{own[2]} {shared} {own[3]}", own[4], f"{own[5]} {shared}"]
    rows = [(1, text[0]), (1, text[0]), (2, text[1]), (2, text[1]), (2, text[2]), (None, text[3]), (None, text[3])]
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    got = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found)
    # The shared passage stays where it comes first, with the spaces beside it where those match too.
    first = [(0, text[3])] * 2
    later = plain([(0, text[3].encode()), (1, text[0].encode()), (2, text[1].encode())], 100)
    assert got[:2] == first and (2, text[2]) in got and len(got) == len(rows)
    for doc in (1, 2):
        same = [r for r in found if r.doc_id == doc and r.n_removed]
        assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in same] == [later[doc]] * 2


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
