"""Scoring texts with a probabilistic suffix tree learned from the corpus.

The tree's states are byte contexts of up to LONGEST_CONTEXT bytes. A context stays only if what
follows it differs enough from what follows its shorter suffix, however rare it is. The next byte's probability comes from the longest state that ends the text so far, smoothed with
those of its suffixes. Words are also known as a whole: a small part of each word's probability
is its share of the corpus's words, the rest is that of spelling it by the tree.

The tree grows with the corpus, so it is never in one place: every task gets the commonest strings
and words, and the others are looked up by joins.

Texts are words in lower case (A-Z only), each followed by a space, and an end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.llm.staging import Staging

LONGEST_CONTEXT = 5
LEAST_SHARE = 5e-7  # of all words, for those every task gets; so there are at most 1 / LEAST_SHARE
SHARED_STRINGS = 1_000_000  # that every task gets, at most
SHORT = 3
PART_STRINGS = 250_000
LEAST_DIVERGENCE = 2.0
SPELLED = 0.8
BYTES_COUNTED_AT_ONCE = 4_000_000
BYTES_SCORED_AT_ONCE = 500_000  # scoring takes about 50 times the memory of the text
COUNTED_AT_ONCE = 2_000_000  # distinct strings that a task holds while it counts
PAD = b"\n" * LONGEST_CONTEXT
BASE = np.uint64(0x100000001B3)


def _text(texts: list[str | None], most: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(which texts, their bytes, ends of texts), a few at a time; each text has PAD before it."""
    first, size, parts = 0, 0, []
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        parts.append(PAD + b" ".join(words) + (b" \n" if words else b"\n"))
        size += len(parts[-1])
        if size > most or i == len(texts) - 1:
            yield slice(first, i + 1), np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])
            first, size, parts = i + 1, 0, []


def _grams(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all bytes but the padding, and each with the context before it as one number."""
    real = np.ones(len(text), bool)
    real[(np.concatenate([[0], ends[:-1]])[:, None] + np.arange(len(PAD))).ravel()] = False
    keys = np.zeros(len(text), np.uint64)
    for back in range(LONGEST_CONTEXT, -1, -1):
        keys[LONGEST_CONTEXT:] = keys[LONGEST_CONTEXT:] << np.uint64(8) | text[LONGEST_CONTEXT - back : len(text) - back]
    return np.flatnonzero(real), keys[real]


def _words(text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the words among ``places``, and a 64-bit hash of each word."""
    last = (text[places] == 32) | (text[places] == 10)
    starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
    at = np.arange(len(places)) - np.repeat(starts, np.diff(np.append(starts, len(places))))
    power = np.cumprod(np.concatenate([[1], np.full(at.max(), BASE)]).astype(np.uint64))
    x = np.add.reduceat((text[places].astype(np.uint64) + np.uint64(1)) * power[at], starts)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return starts, x ^ x >> np.uint64(29)


def _sum(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(word boolean, key long, n long): counts of all words, and of all bytes with their contexts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[bool, tuple] = {}
        rows = lambda word, keys, n: pd.DataFrame({"word": word, "key": keys.view(np.int64), "n": n})
        for batch in batches:
            for _, text, ends in _text(batch["text"].to_list(), BYTES_COUNTED_AT_ONCE):
                places, grams = _grams(text, ends)
                for word, keys in ((False, grams), (True, _words(text, places)[1])):
                    new = np.unique(keys, return_counts=True)
                    sums[word] = _sum(*zip(sums[word], new)) if word in sums else new
                    if len(sums[word][0]) > COUNTED_AT_ONCE:
                        yield rows(word, *sums.pop(word))
        for word, counted in sums.items():
            yield rows(word, *counted)

    return docs.select("text").mapInPandas(run, "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n"))


class Table:
    """Numbers by 64-bit key, for looking up whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys) * 2).bit_length())
        self.keys, self.values, self.used = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.float32), np.zeros(1 << self.bits, bool)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[~self.used[slot[left]]]
            self.keys[slot[free]], self.values[slot[free]], self.used[slot[free]] = keys[free], values[free], True
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(is there, value) for each key."""
        slot = self._slot(keys)
        wrong = np.flatnonzero(self.used[slot] & (self.keys[slot] != keys))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) % len(self.keys)
            wrong = wrong[self.used[slot[wrong]] & (self.keys[slot[wrong]] != keys[wrong])]
        return self.used[slot], self.values[slot]


Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # strings, log-probabilities of their last bytes, contexts, weights


def _level(keys: np.ndarray, n: np.ndarray, shorter: list[Level]) -> Level:
    """What follows each context of one length, smoothed with what follows its suffix.

    All that was never seen after a context shares the context's weight, as the suffix has it.
    """
    before, place = np.unique(keys >> np.uint64(8), return_inverse=True)
    up = _follow(shorter, keys)
    kinds, times = np.bincount(place) + 1, np.bincount(place, n)
    log = np.log((n + kinds[place] * np.exp(up)) / (times + kinds)[place])
    return keys, log, before, np.log(kinds / (times + kinds))


def _follow(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Log-probability of each key's last byte after the context before it."""
    if not levels:
        return np.full(len(keys), -np.log(256.0))  # what no context at all says
    (every, log, before, weight), keys = levels[-1], keys & _mask(len(levels))
    if not len(every):
        return _follow(levels[:-1], keys)
    at = np.minimum(np.searchsorted(every, keys), len(every) - 1)
    out, miss = log[at], every[at] != keys
    if miss.any():
        context = keys[miss] >> np.uint64(8)
        at = np.minimum(np.searchsorted(before, context), len(before) - 1)
        out[miss] = np.where(before[at] == context, weight[at], 0) + _follow(levels[:-1], keys[miss])
    return out


def _mask(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


def _states(keys: np.ndarray, n: np.ndarray, short: list[Level]) -> list[Level]:
    """The tree's levels from counted strings that hold all there is after their last SHORT context bytes."""
    levels = list(short)
    for length in range(len(short), LONGEST_CONTEXT + 1):
        levels.append(_level(*_sum([keys & _mask(length + 1)], [n]), levels))
    # Keep contexts that tell enough beyond their suffix, and every suffix of those.
    suffixes = np.zeros(0, np.uint64)
    for length in range(LONGEST_CONTEXT, len(short) - 1, -1):
        every, log, before, weight = levels[length]
        counted = _sum([keys & _mask(length + 1)], [n])[1]
        gain = np.bincount(np.searchsorted(before, every >> np.uint64(8)), counted * (log - _follow(levels[:length], every)), len(before))
        keep = (gain >= LEAST_DIVERGENCE) | np.isin(before, suffixes)
        suffixes = before[keep] & _mask(length - 1)
        stays = keep[np.searchsorted(before, every >> np.uint64(8))]
        levels[length] = every[stays], log[stays], before[keep], weight[keep]
    return levels


def string_logs(counts: DataFrame, asked: DataFrame, staging: Staging) -> DataFrame:
    """(key long, log double): for each distinct key of ``asked``, its last byte's log-probability.

    ``counts`` is what ``corpus_counts`` returned. The tree is built in parts, each with all
    strings that share the last SHORT bytes of context, so it may grow with the corpus. Contexts
    shorter than that are few; they always stay, and every part gets them.
    """
    seen = counts.where("not word").select("key", "n")
    length = F.explode(F.sequence(F.lit(0), F.lit(SHORT - 1))).alias("length")
    suffix = F.col("key").bitwiseAND(F.expr("shiftleft(1L, 8 * (length + 1)) - 1"))
    few = seen.select("key", "n", length).groupBy("length", suffix.alias("key")).agg(F.sum("n").alias("n"))
    few = few.toArrow().to_pandas().sort_values("key")
    short: list[Level] = []
    for k in range(SHORT):
        level = few[few["length"] == k]
        short.append(_level(level["key"].to_numpy().view(np.uint64), level["n"].to_numpy(), short))
    shared = counts.sparkSession.sparkContext.broadcast(short)

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        wanted = keys[n == 0]
        logs = _follow(_states(keys[n > 0], n[n > 0], shared.value), wanted) if len(wanted) else np.zeros(0)
        return pd.DataFrame({"key": wanted.view(np.int64), "log": logs})

    rows = staging.keep(seen.union(asked.select("key").distinct().withColumn("n", F.lit(0).cast("long"))))
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    part = F.pmod(F.xxhash64(context), F.lit(1 + rows.count() // PART_STRINGS))
    return staging.keep(rows.groupBy(part.alias("part")).applyInPandas(follow, "key long, log double"))


@dataclass
class Model:
    """strings: log-probabilities of the commonest strings' last bytes. common: counts of the common words. Both limited in size."""

    strings: Table
    common: Table
    total: int
    distinct: int


def train(counts: DataFrame, staging: Staging) -> Model:
    """Fit on what ``corpus_counts`` returned (written, as it is read several times)."""
    sums = {r["word"]: (r["n"], r["kinds"]) for r in counts.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    total, distinct = sums.get(True, (0, 0))
    power = F.floor(F.log2("n")).cast("int")
    least, many = 63, 0
    for r in counts.where("not word").groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        many += r["count"]
        if many > SHARED_STRINGS:
            break
        least = r["power"]
    often = string_logs(counts, counts.where(~F.col("word") & (power >= least)), staging)
    common = counts.where(F.col("word") & (F.col("n") >= LEAST_SHARE * total)).select("key", "n")
    return Model(_table(often), _table(common), total, distinct)


def _table(rows: DataFrame) -> Table:
    keys, values = rows.toArrow().columns  # far smaller on the way than rows of Python objects
    return Table(keys.to_numpy().view(np.uint64), values.to_numpy())


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Both inputs have doc_id and text; the model learns from ``training``. Tokens are words and
    one end per text. n_known counts tokens seen in training, train_tokens all tokens there.
    base_score is the log10 probability by word counts alone, plus one each; score is the
    model's. A null or empty text is just an end. Without training texts all bytes are equally
    likely.
    """
    staging = Staging(docs.sparkSession)
    counts = staging.keep(corpus_counts(training))
    model = train(counts, staging)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    total, space = model.total, model.total + model.distinct + 1
    spell = SPELLED if total else 1.0
    known = (1 - spell) / max(1, total)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            for which, text, ends in _text(batch["text"].to_list(), BYTES_SCORED_AT_ONCE):
                places, grams = _grams(text, ends)
                starts, words = _words(text, places)
                found, log = model.strings.find(grams)
                logs = np.add.reduceat(np.where(found, log, 0).astype(float), starts)
                there, n = model.common.find(words)
                of = np.searchsorted(ends, places[starts], "right")
                size = len(ends)
                # Words with a string that isn't at hand get their probability once it is looked up.
                lost = np.flatnonzero(~found)
                at = np.searchsorted(starts, lost, "right") - 1
                whole = np.ones(len(starts), bool)
                whole[at] = False
                mixed = np.where(there & whole, np.log10(np.where(there, n, 1) * known + np.exp(logs) * spell), 0)
                base = np.where(there, np.log10((n.astype(float) + 1) / space), 0)
                rare = np.flatnonzero(~there & whole)
                by_text = lambda values, texts: np.split(values, np.searchsorted(texts, np.arange(1, size)))
                yield pd.DataFrame(
                    {
                        "row": batch["row"].to_numpy()[which], "doc_id": batch["doc_id"].to_numpy()[which],
                        "n_tokens": np.bincount(of, minlength=size), "known": np.bincount(of, there, size).astype(int),
                        "base": np.bincount(of, base, size), "mixed": np.bincount(of, mixed, size),
                        "words": by_text(words[rare].view(np.int64), of[rare]), "logs": by_text(logs[rare], of[rare]),
                        "lost": by_text(grams[lost].view(np.int64), of[at]), "at": by_text(at, of[at]), "word": by_text(words[at].view(np.int64), of[at]),
                        "n": by_text(np.where(there, n, 0)[at].astype(float), of[at]), "log": by_text(logs[at], of[at]),
                    }
                )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kinds = "row long, doc_id long, n_tokens long, known long, base double, mixed double, words array<long>, logs array<double>"
    kinds += ", lost array<long>, at array<long>, word array<long>, n array<double>, log array<double>"
    scored = staging.keep(numbered.mapInPandas(run, kinds))
    unzip = lambda *names: scored.select("row", F.explode(F.arrays_zip(*names)).alias("w")).select("row", "w.*")
    lost = unzip("lost", "at", "word", "n", "log").withColumnRenamed("lost", "key")
    logs = string_logs(counts, lost, staging).withColumnRenamed("log", "more")
    word = [F.first(c).alias(c) for c in ("word", "n")]
    spelt = staging.keep(lost.join(logs, "key").groupBy("row", "at").agg(*word, (F.first("log") + F.sum("more")).alias("log")))
    rare = unzip("words", "logs").toDF("row", "key", "log").union(spelt.where("n = 0").select("row", "word", "log"))
    seen = counts.where(F.col("word") & (F.col("n") < LEAST_SHARE * total)).select("key", "n")
    n = F.coalesce("n", F.lit(0))
    # Spelled-out probabilities below the smallest double are kept as logarithms.
    spelled = F.col("log") / math.log(10) + math.log10(spell)
    mixed = F.when(n == 0, spelled).otherwise(F.log10(n * known + F.exp("log") * spell)).alias("mixed")
    looked_up = rare.join(seen, "key", "left").select("row", "n", F.log10((n + 1) / F.lit(float(space))).alias("base"), mixed)
    at_hand = spelt.where("n > 0").select("row", F.lit(None).cast("long").alias("n"), F.lit(0.0).alias("base"), mixed)
    sums = looked_up.union(at_hand).groupBy("row").agg(
        F.count("n").alias("more"), F.sum("base").alias("base_more"), F.sum("mixed").alias("mixed_more")
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(sums, "row", "left").select(
        "doc_id", "n_tokens", plus("known", "more").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base", "base_more").alias("base_score"), plus("mixed", "mixed_more").alias("score"),
    )
