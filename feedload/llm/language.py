"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
HASH_BITS = 15
LONGEST_NGRAM = 3
MAX_LANGUAGES = 500
SAMPLE_PER_LANGUAGE = 5000


@dataclass
class LanguageModel:
    """Log probabilities by n-gram bucket (rows) and language (columns).

    Its size is at most 2^HASH_BITS x MAX_LANGUAGES numbers, whatever the size of the corpus.
    """

    languages: list[str]
    prior: np.ndarray
    ngram: np.ndarray
    usual: np.ndarray  # mean log probability of an n-gram in each language's labelled texts


@cache
def _letters() -> np.ndarray:
    """For every code point: is it a letter?"""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of a text's words; None when it has no letter.

    Letters are lower-cased, and each run of other characters counts as one space, so digits,
    markup and punctuation do not decide.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    stays = letter.copy()
    stays[1:] |= letter[:-1]
    codes = np.concatenate([[32], np.where(letter, codes, 32)[stays], [32]]).astype(np.uint32)
    grams, total = codes, np.zeros(1 << HASH_BITS, np.int64)
    for n in range(1, LONGEST_NGRAM + 1):
        if n > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        mixed = (grams ^ grams >> np.uint32(15)) * np.uint32(0x9E3779B1)
        total += np.bincount(mixed >> np.uint32(32 - HASH_BITS), minlength=1 << HASH_BITS)
    return total


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on the (doc_id, text, lang) rows whose text and lang are not null.

    About ``sample_per_language`` rows of each language are used, chosen by a hash of doc_id.
    Counting runs on the executors; the sums, one row per language and bucket at most, come
    to the driver. None when there is nothing to learn from.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if not sizes:
        return None
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} languages: lang doesn't seem to hold language codes")
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (counts := ngram_counts(text)) is not None:
                    sums[lang] = sums[lang] + counts if lang in sums else counts
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    sums = sample.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
    sums = sums.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    if not languages:
        return None
    table = np.zeros((1 << HASH_BITS, len(languages)))
    table[sums["bucket"], np.searchsorted(languages, sums["lang"])] = sums["n"]
    prior = np.log(np.array([sizes[k] for k in languages], float) / sum(sizes[k] for k in languages))
    ngram = np.log((table + 0.5) / (table + 0.5).sum(0))
    return LanguageModel(languages, prior, ngram.astype(np.float32), (table * ngram).sum(0) / table.sum(0))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred (string), score (posterior probability, 0 to 1) and fit (double) added.

    The score only compares the learned languages with each other, so it is near 1 for most texts
    in any other language too. fit tells these apart: the mean log probability of the text's
    n-grams in lang_pred, less that of the language's labelled texts. It is about 0 for texts like
    those, whatever their length, and far below for others.

    Only the text is looked at, all of it. A text that is null or has no letter, and every
    text when there is no model, gets ``und``, 0 and a null fit. Columns of ``docs`` that are
    already called lang_pred, score or fit are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fit double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, found = shared.value, []
        for text in texts:
            counts = ngram_counts(text) if model else None
            if counts is None:
                found.append((UNDETERMINED, 0.0, None))
                continue
            used = np.flatnonzero(counts)
            logs = model.prior + counts[used] @ model.ngram[used].astype(float)
            chances = np.exp(logs - logs.max())
            best = int(chances.argmax())
            fit = (logs[best] - model.prior[best]) / counts.sum() - model.usual[best]
            found.append((model.languages[best], float(chances[best] / chances.sum()), float(fit)))
        return pd.DataFrame(found, columns=["lang", "score", "fit"]).astype({"fit": float})

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "fit": F.col("_found.fit")}).drop("_found")
