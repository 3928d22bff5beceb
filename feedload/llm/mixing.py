"""Mixing documents so that domains reach target shares of the tokens.

Documents belong to domains softly: a classifier fitted on a labelled table gives each document
a probability per domain. Each document then gets a rate, how often it should appear, such that
the expected tokens per domain, sum of rate x tokens x probability, meet the targets.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.staging import Staging

FEATURES = 1 << 14
LABELLED_ROWS = 20_000
ROWS_OF_EACH = 1_000
MOST_DOMAINS = 1_000
ROUNDS = 20
LEAST_MISS = 1e-3  # of the tokens of the whole mix


def _features(docs: DataFrame) -> DataFrame:
    """Adds _words' count as tokens and their hashed counts; null and blank texts have none."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: w != "")
    counted = HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES).transform(docs.select("*", words.alias("_words")))
    return counted.withColumn("tokens", F.size("_words").cast("long")).drop("_words")


def domain_posteriors(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> tuple[DataFrame, list[str]]:
    """(doc_id, tokens, posterior array of double) per document, and the domains in array order.

    ``labels`` has doc_id and domain; null domains are left out. The classifier is fitted on
    about ``labelled_rows`` of its rows, chosen by a hash of doc_id, and applied to all texts.
    Of a rare domain more rows are taken, about ROWS_OF_EACH or all it has, and weigh less. The
    domains are those with a labelled document; beyond MOST_DOMAINS, the most frequent ones.
    """
    docs, labels = docs.select("doc_id", "text"), labels.where("domain is not null").select("doc_id", "domain").dropDuplicates(["doc_id"])
    sizes = {r["domain"]: r["count"] for r in labels.groupBy("domain").count().orderBy(F.desc("count"), "domain").limit(MOST_DOMAINS).collect()}
    even = min(1.0, labelled_rows / max(1, sum(sizes.values())))
    share = F.create_map(*[F.lit(x) for d, n in sizes.items() for x in (d, min(1.0, max(even, ROWS_OF_EACH / n)))] or [F.lit(""), F.lit(1.0)])
    labels = labels.withColumn("_share", share[F.col("domain")])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("_share") * (1 << 20)).join(docs.select("doc_id"), "doc_id", "left_semi")
    domains = sorted(r[0] for r in chosen.select("domain").distinct().collect())
    if len(domains) < 2:
        words = _features(docs).select("doc_id", "tokens")
        return words.withColumn("posterior", F.array(*[F.lit(1.0) for _ in domains]).cast("array<double>")), domains
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = _features(docs.join(F.broadcast(chosen), "doc_id")).select("_features", number.cast("double").alias("label"), (even / F.col("_share")).alias("_weight"))
    model = LogisticRegression(featuresCol="_features", probabilityCol="_chances", weightCol="_weight", maxIter=30, regParam=1e-3, family="multinomial").fit(sample)
    return model.transform(_features(docs)).select("doc_id", "tokens", vector_to_array("_chances").alias("posterior")), domains


def fit_rates(members: DataFrame, targets: list[float], rounds: int = ROUNDS) -> DataFrame:
    """``members`` (tokens, posterior) with rate added: nonnegative, least squares to ``targets``.

    ``targets`` are tokens per domain, in the order of the posteriors. Projected gradient with
    lazy projection: the gradient steps add up, and a rate is 1 less its domains' summed steps,
    or 0 where that is negative. So a rate follows from one number per domain and the document's
    own posterior, and a round exchanges a few sums only, however many rounds went before.

    Misses are measured by the inverse of the domains' overlap (the tokens each two of them
    share). In that measure a step of 1 is the largest that always converges, and the first one
    alone meets the targets if no rate stops at 0. Later rounds carry on in the direction of the
    last one (Nesterov's momentum), for targets that can only be approached, such as 0 for a
    domain every document has a trace of. Domains no document belongs to stay at 0.
    """
    domains = range(len(targets))

    def rate(steps: np.ndarray) -> Column:
        against = sum((float(steps[k]) * F.col("posterior")[k] for k in domains), F.lit(0.0))
        return F.greatest(F.lit(0.0), 1.0 - against)

    if not targets:
        return members.withColumn("rate", F.lit(1.0))
    weight = [F.col("tokens") * F.col("posterior")[k] for k in domains]
    shared = members.agg(*[F.sum(weight[j] * F.col("posterior")[k]) for j in domains for k in domains]).first()
    overlap = np.array([s or 0.0 for s in shared]).reshape(len(targets), -1)
    inverse = np.linalg.pinv(overlap, hermitian=True)
    reached = overlap.sum(axis=1)  # a document's posteriors add up to 1
    steps = ahead = np.zeros(len(targets))
    for done in range(rounds):
        missed = np.where(overlap.any(axis=1), reached - np.array(targets), 0.0)
        if np.abs(missed).max() <= LEAST_MISS * sum(targets):
            break
        before, steps = steps, ahead + inverse @ missed
        ahead = steps + done / (done + 3) * (steps - before)
        reached = np.array([s or 0.0 for s in members.agg(*[F.sum(rate(ahead) * w) for w in weight]).first()])
    return members.withColumn("rate", rate(ahead))


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float], whole: str | None = None, headroom: float = 1.0) -> DataFrame:
    """One row per document: doc_id, tokens, domain (the likeliest), posterior, rate.

    ``weights`` are the wanted shares per domain; domains not named get 0. The mix is as large
    as can be without using a domain more than ``headroom`` times; with ``whole``, only that
    domain counts for this, and others may fall short or be repeated.
    Null or empty texts have no tokens; their rate follows their posterior like any other.
    """
    staging = Staging(docs.sparkSession)
    members, domains = domain_posteriors(docs, labels)
    members = staging.keep(members)
    share = [weights.get(d, 0.0) / (sum(weights.values()) or 1.0) for d in domains]
    sums = members.agg(*[F.sum(F.col("tokens") * F.col("posterior")[k]) for k in range(len(domains))]).first() if domains else []
    limits = {d: (n or 0.0) / s for d, n, s in zip(domains, sums, share) if s > 0}
    tokens = headroom * limits.get(whole, min(limits.values(), default=0.0))
    fitted = fit_rates(members, [s * tokens for s in share])
    likeliest = F.array(*map(F.lit, domains)).cast("array<string>")[F.array_position("posterior", F.array_max("posterior")).cast("int") - 1] if domains else F.lit(None).cast("string")
    return fitted.select("doc_id", "tokens", likeliest.alias("domain"), "posterior", "rate")
