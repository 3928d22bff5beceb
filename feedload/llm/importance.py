"""Importance resampling: drawing documents that look like a target collection.

Words, and runs of them, are hashed into a fixed number of buckets. A bucket's gain says how much
commoner it is in the target than in the documents, and a document's weight is the sum over its
words. Adding Gumbel noise to the weights and taking the highest draws without replacement, each
document with odds that follow its weight.

The highest are found by a distributed radix sort. Each pass deals the rows by one digit of the
key, lowest digit first, and keeps the order of the pass before among equal digits: a row's new
place is the number of rows with a smaller digit, plus those with the same digit in earlier blocks,
plus those before it in its own block. Blocks have a fixed number of rows, so no task grows with
the table, and every place is known exactly without comparing rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.staging import Staging

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in UTF-8, with A-Z in lower case
KNOWN_FEATURES = 200_000
DIGIT_BITS = 11
BLOCK_ROWS = 1_000_000


class Buckets(dict):
    """The bucket of each feature, remembered for the common ones."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KNOWN_FEATURES:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words of a text, and the buckets of all its features."""
        words = WORD.findall((text or "").encode("utf-8").lower())
        found = [np.fromiter(map(self.__getitem__, words), np.int64, len(words))]
        for n in range(2, longest + 1):
            runs = map(b" ".join, zip(*(words[i:] for i in range(n))))
            found.append(np.fromiter(map(self.__getitem__, runs), np.int64))
        return len(words), np.concatenate(found)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How often each bucket occurs in all texts (column text): ``buckets`` numbers."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(known.of(text, longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    sums = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"]] = sums["n"]
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the documents."""
    n = float(len(documents))
    ratio = (target + 1.0) * (documents.sum() + n) / ((documents + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_words, n_features, weight."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Buckets(len(shared.value))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, features = known.of(text, longest)
                rows.append((n_words, len(features), int(shared.value[features].sum())))
            found = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield found

    return docs.select("doc_id", "text").mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long")


def _digits(key: str, descending: bool, low: int, high: int, nulls: int) -> Iterator[Column]:
    """The digits of a key that differ between rows, lowest first; nulls come last."""
    if high - low < 1 << 63:
        number, bits = F.col(key) - F.lit(low), (high - low).bit_length()
    else:
        number, bits = F.col(key).bitwiseXOR(F.lit(-1 << 63)), 64
    last = (1 << DIGIT_BITS) - 1
    for at in range(0, bits, DIGIT_BITS):
        digit = F.shiftrightunsigned(number, at).bitwiseAND(F.lit(last))
        yield F.coalesce(F.lit(last) - digit if descending else digit, F.lit(0)).cast("int")
    if nulls:
        yield F.col(key).isNull().cast("int")


def radix_ranked(rows: DataFrame, order: Sequence[tuple[str, bool]], staging: Staging) -> DataFrame:
    """``rows`` with rank (from 1) by the long columns in ``order``: (name, is it descending).

    The first column counts most. Rows equal in all of them get consecutive ranks in any order.
    """
    first = [F.spark_partition_id().alias("_block"), F.monotonically_increasing_id().alias("_place")]
    placed = staging.keep(rows.select("*", *first))
    limits = placed.agg(*[f(name) for name, _ in order for f in (F.min, F.max, lambda c: F.count_if(F.col(c).isNull()))]).first()
    digits = []
    for i, (name, descending) in reversed(list(enumerate(order))):
        low, high, nulls = limits[3 * i : 3 * i + 3]
        digits += _digits(name, descending, low or 0, high or 0, nulls)
    for digit in digits or [F.lit(0)]:
        dealt = placed.withColumn("_digit", digit)
        sizes = dealt.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
        totals = sorted((r[0], r[1]) for r in sizes.groupBy("_digit").agg(F.sum("_n")).collect())  # one row per digit
        smaller = np.cumsum([0, *(n for _, n in totals)])
        bases = rows.sparkSession.createDataFrame([(d, int(n)) for (d, _), n in zip(totals, smaller)], "_digit int, _base long")
        earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(F.broadcast(bases), "_digit")
        starts = starts.select("_digit", "_block", (F.col("_base") + F.col("_before")).alias("_start"))
        within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place")) - 1
        moved = dealt.withColumn("_within", within).join(starts, ["_digit", "_block"])
        place = (F.col("_start") + F.col("_within")).cast("long")
        after = staging.keep(moved.select(*rows.columns, F.floor(place / BLOCK_ROWS).cast("int").alias("_block"), place.alias("_place")))
        staging.drop(placed)
        placed = after
    return placed.select(*rows.columns, (F.col("_place") + 1).alias("rank"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_features, weight, score, rank (all long).

    ``docs`` has doc_id (long) and text, ``target`` text. Words are runs of digits, of letters
    from a to z in either case and of all characters beyond ASCII; features are all runs of 1 to
    ``longest`` words. Of the documents with at least ``least_words`` words, the ``percent`` with the
    highest scores are drawn; rank is their order, ties going to the smaller doc_id, and null for
    all others. A null or empty text has no words. The noise in the score follows doc_id and
    ``seed`` alone, so a table gives the same draw at any time. Repeated rows are drawn one by one;
    a null doc_id has noise of its own and loses ties. Other columns are ignored.
    """
    staging = Staging(docs.sparkSession)
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))
    scored = staging.keep(weighted(docs, gain, longest).withColumn("score", F.col("weight") + noise))
    able = F.col("n_words") >= least_words
    ranked = radix_ranked(scored.where(able), [("score", True), ("doc_id", False)], staging)
    most = scored.where(able).count() * percent // 100
    rank = F.when(F.col("rank") <= most, F.col("rank"))
    return ranked.withColumn("rank", rank).union(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
