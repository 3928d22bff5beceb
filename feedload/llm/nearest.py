"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A pseudo-random rotation (random signs and a fast Hadamard transform, three times over) is
applied to each unit vector, and the signed axis it then lies nearest to is its bucket. Vectors
at a small angle tend to share a bucket. Large tables join the axes of several rotations into one
bucket, so that buckets keep their size. Every vector is in one bucket of each of a few tables; a
query looks into several buckets, nearest axes first. Candidates are ranked exactly.

How many buckets depends on the data: vectors without near neighbours need more. So a few queries are
first compared with all rows, to see how far down their lists the buckets of true neighbours are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.staging import Staging
from feedload.llm.vectors import matrix, scaled, unit, usable

TABLES = 4
CELL_ROWS = 20_000
AUDITED = 200
RECALL = 0.95
MOST_PROBES = 4096
FOUND = "query_id long, vec_id long, score double"


def _hadamard(x: np.ndarray) -> np.ndarray:
    width = 1
    while width < x.shape[1]:
        halves = x.reshape(len(x), -1, 2, width)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(x.shape)
        width *= 2
    return x / np.sqrt(x.shape[1])


def axis_scores(rows: np.ndarray, table: int) -> np.ndarray:
    """Nearness of each vector to the signed axes of a table: first all positive, then all negative."""
    wide = np.zeros((len(rows), 1 << (rows.shape[1] - 1).bit_length()))
    wide[:, : rows.shape[1]] = unit(rows)
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, wide.shape[1])):
        wide = _hadamard(wide * signs)
    return np.concatenate([wide, -wide], 1)


def buckets(rows: np.ndarray, table: int, rotations: int, most: int = MOST_PROBES) -> np.ndarray:
    """The buckets of each vector in a table, nearest first; the first is its own."""
    found, near = np.zeros((len(rows), 1), np.int64), np.zeros((len(rows), 1))
    axes = max(1, round(min(most, MOST_PROBES) ** (1 / rotations)))
    for rotation in range(rotations):
        scores = axis_scores(rows, table + TABLES * rotation)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :axes]
        found = (found[:, :, None] * scores.shape[1] + best[:, None]).reshape(len(rows), -1)
        near = (near[:, :, None] + np.take_along_axis(scores, best, 1)[:, None]).reshape(len(rows), -1)
    return np.take_along_axis(found, np.argsort(-near, axis=1, kind="stable")[:, :most], 1)


def _buckets(vectors: DataFrame, rotations: int, probes: int) -> DataFrame:
    """Each vector once per table and bucket: its own, or as many as ``probes`` of the nearest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):  # vectors of one length at a time
                for table in range(TABLES):
                    found = buckets(matrix(rows["vector"]), table, rotations, probes)
                    dealt = rows.iloc[np.repeat(np.arange(len(rows)), found.shape[1])]
                    yield dealt.assign(bucket=found.ravel() * TABLES + table)

    return vectors.mapInPandas(run, "id long, vector array<double>, bucket long")


def probes_needed(rows: DataFrame, queries: DataFrame, k: int, rotations: int) -> int:
    """How many buckets of each table to look into, by at most AUDITED queries compared with all rows."""
    sample = [(r["id"], r["vector"]) for r in queries.orderBy(F.xxhash64("id"), "id").limit(AUDITED).collect()]
    widths = {len(v) for _, v in sample}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = {w: [q for q in sample if len(q[1]) == w] for w in widths}
        vectors = {w: np.array([v for _, v in some], float) for w, some in asked.items()}
        lists = {w: [buckets(v, table, rotations) for table in range(TABLES)] for w, v in vectors.items()}
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].map(len)):
                if width not in asked:
                    continue
                there = matrix(same["vector"])
                own = [buckets(there, table, rotations, 1)[:, 0] for table in range(TABLES)]
                ids = np.array([i for i, _ in asked[width]])
                near = unit(vectors[width]) @ unit(there).T
                near[ids[:, None] == same["id"].to_numpy()] = -2
                for q, scores in enumerate(near):
                    best = np.argsort(-scores)[:k]
                    hits = np.stack([lists[width][t][q] == own[t][best][:, None] for t in range(TABLES)])
                    place = np.where(hits.any(2), hits.argmax(2), MOST_PROBES).min(0)
                    yield pd.DataFrame({"id": ids[q], "score": scores[best], "place": place + 1})

    found = rows.mapInPandas(run, "id long, score double, place int").where("score > -2")
    order = Window.partitionBy("id").orderBy(F.desc("score"))
    places = [r[0] for r in found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).select("place").collect()]
    return int(np.quantile(places, RECALL, method="higher")) if places else 1


def _best(query: np.ndarray, rows: np.ndarray, near: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows by exact cosine, ties to smaller ids; ``near`` has it up to rounding."""
    if len(near) > k:
        close = np.flatnonzero(near >= np.partition(near, -k)[-k] - 1e-9)
        rows, ids = rows[close], ids[close]
    exact = (rows * query).sum(1) / (np.sqrt((rows * rows).sum(1)) * np.sqrt((query * query).sum()))
    order = np.lexsort((ids, -exact))[:k]
    return ids[order], exact[order]


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best of every bucket that a query shares with rows; both have id, vector and bucket.

    Large buckets are cut into blocks of rows and of queries, and each pair of blocks is one
    cell, so a task holds a fixed number of rows whatever a bucket's size.
    """
    parts = lambda df, name: df.groupBy("bucket").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias(name))
    sizes = parts(rows, "row_parts").join(parts(queries, "query_parts"), "bucket")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    all_ = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = rows.join(sizes, "bucket").select("id", "vector", "bucket", own("row_parts").alias("r"), all_("query_parts").alias("q"))
    queries = queries.join(sizes, "bucket").select("id", "vector", "bucket", all_("row_parts").alias("r"), own("query_parts").alias("q"))

    def rank(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, asked in queries.groupby(queries["vector"].map(len)):
            same = rows[rows["vector"].map(len) == width]
            if not len(same):
                continue
            ids, there = same["id"].to_numpy(), matrix(same["vector"])
            there, wanted = scaled(there), scaled(matrix(asked["vector"]))
            units = unit(there)
            for query, vector, one in zip(asked["id"], wanted, unit(wanted)):
                other = ids != query
                best, scores = _best(vector, there[other], (units @ one)[other], ids[other], k)
                found.append(pd.DataFrame({"query_id": query, "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return rows.groupBy("bucket", "r", "q").cogroup(queries.groupBy("bucket", "r", "q")).applyInPandas(rank, FOUND)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(query_id, rank from 1, vec_id, score): the k nearest rows found for each query.

    Both inputs have vec_id (long) and embedding (array of numbers). score is the cosine in
    double precision; ties go to the smaller vec_id, and rows with the query's own vec_id are
    left out. Vectors that are null, zero or hold null or non-finite components take no part,
    and only vectors of equal length are compared. A query that finds fewer than k rows in its
    buckets is searched again over all rows, so it gets k whenever there are as many.
    Repeated rows count once. Buckets are made so small that they hold about ``cell_rows`` rows.
    """
    staging = Staging(vectors.sparkSession)
    clean = lambda df: df.where(usable("embedding")).select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows, queries = clean(vectors), clean(queries)
    many, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    rotations = max(1, math.ceil(math.log(max(1, many / cell_rows), max(2, 2 * width))))
    probes = probes_needed(rows, queries, k, rotations)
    found = staging.keep(_search(_buckets(rows, rotations, 1), _buckets(queries, rotations, probes), k).distinct())
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = staging.keep(queries.join(full, F.col("id") == F.col("query_id"), "left_anti"))
    if not short.isEmpty():
        one = F.lit(0).cast("long").alias("bucket")
        found = found.union(_search(rows.select("*", one), short.select("*", one), k)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
