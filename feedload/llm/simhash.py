"""Near-duplicate texts by SimHash fingerprints and a Gray-ordered hierarchical index.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ in at most
``max_bits`` bits are linked, and linked texts form one group.

Finding the links: cut into ``max_bits + 1`` blocks, two linked fingerprints agree in at least
one whole block, so rows are dealt out by (block, its value). The rows of a value are sorted by
Gray rank, which puts fingerprints with shared bits side by side; runs of rows become leaves
and runs of nodes become upper nodes, each holding the bits that all fingerprints below share.
A pair of nodes is dropped as soon as the bits shared on both sides already differ too often,
so whole groups are never compared row by row. Large values are cut into parts, and every pair
of parts is searched, so no task holds more than a fixed number of rows and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.llm.components import Forest, connected_components
from feedload.llm.staging import Staging

HASH_SEED = 42
LEAF_ROWS = 16
NODE_CHILDREN = 8
PAIRS_AT_ONCE = 1 << 20
PART_ROWS = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned number; 0 when it holds no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), PAIRS_AT_ONCE):
        spans = zip(starts[at : at + PAIRS_AT_ONCE], ends[at : at + PAIRS_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint long) of every row of ``docs``; the sign bit is the top bit."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", prints("text").alias("fingerprint"))


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _runs(group: np.ndarray, size: int) -> np.ndarray:
    """Starts of runs of at most ``size`` neighbours of the same group (``group`` is sorted)."""
    first = np.concatenate([[True], group[1:] != group[:-1]])
    at = np.arange(len(group))
    return np.flatnonzero((at - np.maximum.accumulate(np.where(first, at, 0))) % size == 0)


def _products(a: np.ndarray, b: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (child of a, child of b), each unordered pair once."""
    wide = ends[b] - starts[b]
    n = (ends[a] - starts[a]) * wide
    of = np.repeat(np.arange(len(a)), n)
    k = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    x, y = starts[a][of] + k // wide[of], starts[b][of] + k % wide[of]
    once = (x <= y) | (a != b)[of]
    return x[once], y[once]


def near_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of the same group whose fingerprints differ in at most ``max_bits`` bits."""
    order = np.lexsort((_gray_rank(prints), group))
    every, some, at = prints[order], prints[order], group[order]  # bits set in all, in any fingerprint below
    levels = [(every, ~(every ^ some), None, None)]
    size = LEAF_ROWS
    while len(levels) == 1 or (at[1:] == at[:-1]).any():
        starts = _runs(at, size)
        ends = np.append(starts[1:], len(at))
        every, some, at = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), at[starts]
        levels.append((every, ~(every ^ some), starts, ends))
        size = NODE_CHILDREN
    roots = np.arange(len(at))
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        level, a, b = todo.pop()
        bits, shared, starts, ends = levels[level]
        close = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= max_bits
        a, b = a[close], b[close]
        if level == 0:
            yield order[a], order[b]
            continue
        step = PAIRS_AT_ONCE // (LEAF_ROWS if level == 1 else NODE_CHILDREN) ** 2
        for i in range(0, len(a), step):
            todo.append((level - 1, *_products(a[i : i + step], b[i : i + step], starts, ends)))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``docs`` needs doc_id (long) and text. component_id is the smallest doc_id that links lead
    to, the document's own included. A null text counts as empty; texts without words have
    fingerprint zero and are linked with each other like any others. Repeated rows stay
    repeated, an empty table gives an empty result, and other columns are ignored.
    """
    staging = Staging(docs.sparkSession)
    marked = staging.keep(fingerprints(docs, shingle_words))
    first = staging.keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))

    blocks, bits = max_bits + 1, 64 // (max_bits + 1)
    dealt = first.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    value = F.expr(f"shiftrightunsigned(fingerprint, block * {bits}) & {(1 << bits) - 1}")
    dealt = dealt.select("doc_id", "fingerprint", (value * blocks + F.col("block")).alias("value"))
    # At most blocks * 2^bits values exist, and only those with over PART_ROWS rows are listed.
    large = dealt.groupBy("value").count().where(F.col("count") > PART_ROWS)
    large = large.select("value", F.ceil(F.col("count") * 2 / PART_ROWS).cast("int").alias("parts"))
    cells = max(1, first.count() * blocks // PART_ROWS)
    dealt = dealt.join(F.broadcast(large) if bits <= 16 else large, "value", "left")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.concat_ws("-", "value", F.least(own, j), F.greatest(own, j)))
    few = F.array(F.pmod(F.xxhash64("value"), F.lit(cells)).cast("string"))
    dealt = dealt.withColumn("cell", F.explode(F.when(F.col("parts").isNull(), few).otherwise(pairs)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        forest = Forest(len(rows))
        for a, b in near_pairs(rows["fingerprint"].to_numpy().view(np.uint64), rows["value"].to_numpy(), max_bits):
            forest.link(a, b)
        a, b = forest.links()
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    links = dealt.select("cell", "doc_id", "fingerprint", "value").groupBy("cell").applyInPandas(search, "a long, b long")
    joined = connected_components(links, staging).withColumnRenamed("node", "doc_id")
    group = staging.keep(first.join(joined, "doc_id", "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return marked.join(group, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
