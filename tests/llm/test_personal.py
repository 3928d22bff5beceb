"""Personal data: sure spans against plain regular expressions, proposed spans, redaction."""

from __future__ import annotations

import hashlib
import random
import re

from feedload.llm import personal, queries

# Made-up addresses and numbers, some deliberately broken.
PARTS = [
    "a.b@x.org", "a@b@c.de", "x@y", "a@b.c_d@e.f", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "010.0.0255.1", "1..2.3.4", "4111 1111 1111 1111",
    "4111-1111-1111-1112", "4111111111111111222233334444", "4222222222222", "+1 (443) 555-5793", "+1 2", "+49.30.1234567", "+123456789012345678",
    "(443) 555-5793", "call 212-555-0100", "é", "ß😀", ",", "12 34", "-", "token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\"",
]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def holds(kind: int, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return [True, kind == 1 and all(int(p) < 256 for p in found.split(".")), 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15][kind]

    return sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if holds(k, m[0]))


def texts() -> list[str | None]:
    rng = random.Random(5)
    made = ["".join(rng.choice(PARTS) + rng.choice(["", " ", " ", "\n"]) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    return [None, "", "a" * 20_000, "1 " * 100_000, "1.2.3.4 " * 100_000, "x@" + "y." * 5_000, *made]


def test_sure_spans_equal_plain_patterns(spark):
    rows = [(i, t, "kept out") for i, t in enumerate(texts())]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    got = {r.doc_id: [(s.start, personal.NAMES.index(s.kind), s.end) for s in r.spans if s.sure] for r in found}
    assert got == {i: plain_spans(t or "") for i, t, _ in rows}


def test_redaction_takes_out_sure_spans_only(spark):
    texts = [None, "", "A plain text, 12 words.", *(f"before {p} after {p}" for p in PARTS if not re.search(r"555-5793|0100", p))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    clean = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert [clean[i] for i in range(3)] == texts[:3]
    for i, text in enumerate(texts[3:-1], 3):
        assert plain_spans(clean[i]) == []
        assert (clean[i] != text) == bool(plain_spans(text)), text


def test_classifier_takes_credentials_and_leaves_long_words(spark):
    secret = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token = "{secret(i)}" now') for i in range(40)] + [(100 + i, "see " + "longword" * (4 + i % 3) + " here") for i in range(40)]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [s.kind for s in r.spans] for r in found} == {i: ["secret"] if i < 100 else [] for i, _ in rows}


def test_empty_table(spark):
    assert personal.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_document_report(spark, small):
    assert queries.document_personal_data(spark, small).columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
