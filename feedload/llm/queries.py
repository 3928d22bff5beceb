"""The operators applied to whole tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.llm import importance, language, manifest, mixing, nearest, passages, personal, segmentation, sharding, simhash, suffixtree, vector_groups, webpages
from feedload.sources.feeds import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(key: str, folds: int):
    return F.crc32(F.col(key).cast("string")) % folds


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 3-word shingles, at most 3 differing bits."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(_fold("doc_id", 3) != 1))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, at most 64 MB of text each."""
    docs = _table(spark, folder, "documents")
    text_bytes = F.octet_length("text")
    sized = docs.withColumn("n_bytes", F.coalesce(text_bytes, F.lit(0)).cast("long"))
    return sharding.assign_shards(sized, text_bytes, 64 << 20).select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_fits")


def text_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "weak")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear in a mix of 90 % good and 10 % weak text."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return mixing.mix(docs, text_domains(labels), {"good": 0.9, "weak": 0.1})


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the sure kinds, and all spans as text."""
    found = personal.find_personal_data(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    sure = F.filter("spans", lambda s: s.sure)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = map(count, ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(listed(sure).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def vector_groups_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label, at a cosine of 0.98 or more."""
    return vector_groups.near_duplicate_vectors(_table(spark, folder, "embeddings"), least=0.98)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different sampled segmentations of every document into SentencePiece ids."""
    return segmentation.encode(_table(spark, folder, "documents"), segmentation.default_model(), samples=2)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by a model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    scored = suffixtree.score(docs, docs.where(_fold("doc_id", 7) != 2))
    return scored.select("doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), *scored.columns[1:])


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return passages.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def document_draws(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    drawn = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, least_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes and proofs of all documents; a fifth are checked with their text in lower case."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = {"text": F.when(_fold("doc_id", 5) == 0, lower).otherwise(F.col("text"))}
    return manifest.manifest(_table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], "source", "doc_id", changed)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return webpages.extract(_table(spark, folder, "pages"))
