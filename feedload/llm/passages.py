"""Removing passages that occur earlier in the corpus, byte for byte.

A byte is removed when a string of ``window`` bytes that covers it also starts earlier: in a
document with a smaller id, or before it in the same one. Texts that share an id are documents of
their own, in the order of a hash; rows with the same id and text are one document.

Comparing every window of the corpus with every other would move each byte many times over.
Instead each window is filed under its anchor, the shorter string in it with the smallest hash.
Neighbouring windows mostly share an anchor and travel as one segment, about one row per forty
bytes, and equal windows always have equal anchors at equal places. Equal segments are settled
whole. Only where one anchor has different segments are these taken apart into windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.llm.staging import Staging

WINDOW = 100
ANCHOR = 20
BYTES_AT_ONCE = 2_000_000
CELL_SEGMENTS = 20_000
DOCUMENT = ["doc_id", "text_hash"]
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` values, from hashes of runs half as long."""
    width, out = 1, values
    while width < length:
        step = min(width, length - width)
        out = _mix(out[:-step] * np.uint64(0x9E3779B97F4A7C15) + out[step:])
        width += step
    return out


def segments(text: np.ndarray, size: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """(document, first window, number of windows, anchor's hash, segment's hash) of all segments.

    ``text`` holds the bytes of some documents one after another, ``size`` their lengths.
    Documents shorter than a window have none.
    """
    empty = np.zeros(0, np.int64)
    if len(text) < window:
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    values = BYTE_VALUES[text]
    anchors, windows = _hashes(values, ANCHOR), _hashes(values, window)
    # The smallest anchor of each window and its first place, by doubling the stretch looked at.
    width, reach, least, place = 1, window - ANCHOR + 1, anchors, np.arange(len(anchors), dtype=np.int32)
    while width < reach:
        step = min(width, reach - width)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        width += step
    ends = np.cumsum(size)
    doc = np.repeat(np.arange(len(size)), size)[: len(place)]
    within = np.arange(len(place)) + window <= ends[doc]
    first = within.copy()
    first[1:] &= (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(first)
    many = np.add.reduceat(within, first, dtype=np.int64) if len(first) else empty
    whole = _mix(windows[first] * np.uint64(0x9E3779B97F4A7C15) + windows[first + many - 1]) + many.astype(np.uint64)
    return doc[first], first - (ends - size)[doc[first]], many, least[first], whole


def _some(texts: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(which texts, their bytes, their lengths), a few at a time."""
    data = [_encoded(t) for t in texts]
    cuts = np.cumsum([len(d) + 1 for d in data]) // BYTES_AT_ONCE
    for cut in np.unique(cuts):
        which = slice(int(np.searchsorted(cuts, cut)), int(np.searchsorted(cuts, cut, "right")))
        yield which, np.frombuffer(b"".join(data[which]), np.uint8), np.array([len(d) for d in data[which]])


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _repeats(rows: DataFrame, staging: Staging) -> DataFrame:
    """The rows whose (anchor, hash) occurs earlier."""
    place = F.struct("doc_id", "text_hash", "start")
    first = rows.groupBy("anchor", "hash").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first = staging.keep(first.where("n > 1").select("anchor", "hash", "first"))
    return rows.join(first, ["anchor", "hash"]).where(place > F.col("first")).select(*DOCUMENT, "start", "many")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256.

    kept holds the bytes that stay, joined; it may cut a character in two. n_spans counts the
    removed runs. Whether a string occurs earlier is judged on the texts as they came in. A null
    text counts as empty. A null doc_id comes before all others.
    """
    staging = Staging(docs.sparkSession)
    text_hash = F.xxhash64("text", F.col("doc_id").isNull()).alias("text_hash")
    docs = docs.select("doc_id", "text").select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), text_hash, "text", F.col("doc_id").alias("given"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for which, text, size in _some(batch["text"]):
                doc, first, many, anchor, whole = segments(text, size, window)
                ids = {c: batch[c].to_numpy()[which][doc] for c in DOCUMENT}
                yield pd.DataFrame({**ids, "start": first, "many": many, "anchor": anchor.view(np.int64), "hash": whole.view(np.int64)})

    columns = "doc_id long, text_hash long, start int, many int, anchor long, hash long"
    all_ = staging.keep(docs.select(*DOCUMENT, "text").mapInPandas(cut, columns))
    repeated = staging.keep(_repeats(all_, staging))

    # Anchors with different segments: take the first of each kind apart into windows.
    kinds = staging.keep(all_.groupBy("anchor", "hash").agg(F.min(F.struct(*DOCUMENT, "start", "many")).alias("at")).select("anchor", "at.*"))
    staging.drop(all_)
    mixed = staging.keep(kinds.groupBy("anchor").count().where("count > 1"))
    cells = 1 + (mixed.agg(F.sum("count")).first()[0] or 0) // CELL_SEGMENTS
    apart = kinds.join(mixed, "anchor").groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "many", "anchor", "count")).alias("segments"))

    def bytes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text_hash, text, parts in zip(batch["doc_id"], batch["text_hash"], batch["text"], batch["segments"]):
                data = _encoded(text)
                rows += [(doc, text_hash, p["start"], p["anchor"], p["count"], data[p["start"] : p["start"] + p["many"] + window - 1]) for p in parts]
            yield pd.DataFrame(rows, columns=[*DOCUMENT, "start", "anchor", "count", "data"])

    def windows(rows: pd.DataFrame) -> pd.DataFrame:
        size = rows["data"].map(len).to_numpy()
        hashes = _hashes(BYTE_VALUES[np.frombuffer(b"".join(rows["data"]), np.uint8)], window)
        many = size - window + 1
        of, at = np.repeat(np.arange(len(rows)), many), np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        found = hashes[(np.cumsum(size) - size)[of] + at].view(np.int64)
        return pd.DataFrame({**{c: rows[c].to_numpy()[of] for c in DOCUMENT}, "start": rows["start"].to_numpy()[of] + at, "many": 1, "anchor": rows["anchor"].to_numpy()[of], "hash": found})

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        """The windows of a cell that occur earlier in it."""
        each = windows(rows)
        place = [*DOCUMENT, "start"]
        each = each.iloc[np.lexsort([each[c] for c in (*reversed(place), "hash", "anchor")])]
        kind, at = each[["anchor", "hash"]].to_numpy(), each[place].to_numpy()
        new = np.concatenate([[True], (kind[1:] != kind[:-1]).any(1)])
        first = np.maximum.accumulate(np.where(new, np.arange(len(each)), 0))
        # A repeated row has its windows at the place of the first ones, not at a later one.
        return each.loc[(at != at[first]).any(1), [*place, "many"]]

    parts = staging.keep(docs.select(*DOCUMENT, "text").join(apart, DOCUMENT).mapInPandas(bytes_of, "doc_id long, text_hash long, start int, anchor long, count long, data binary"))
    staging.drop(kinds)
    cell = F.pmod(F.xxhash64("anchor"), F.lit(cells))
    few = parts.where(F.col("count") <= CELL_SEGMENTS).groupBy(cell.alias("cell")).applyInPandas(settle, "doc_id long, text_hash long, start int, many int")
    # An anchor with more segments than fit one task: its windows are compared by a distributed aggregate.
    large = parts.where(F.col("count") > CELL_SEGMENTS).mapInPandas(lambda batches: map(windows, filter(len, batches)), columns)
    repeated = staging.keep(repeated.union(few).union(_repeats(large, staging)))
    spans = repeated.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "many")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, parts in zip(texts, spans):
            data = np.frombuffer(_encoded(text), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if parts is not None:
                start = np.array([p["start"] for p in parts])
                np.add.at(edges, start, 1)
                np.add.at(edges, start + np.array([p["many"] for p in parts]) + window - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = data[~gone].tobytes()
            runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            rows.append((len(data), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return docs.join(spans, DOCUMENT, "left").select(F.col("given").alias("doc_id"), keep("text", "spans").alias("k")).select("doc_id", "k.*")
