"""Near-duplicate vectors: small-world graphs per shard, queried by all, and joined groups.

Only vectors with equal labels are compared. Equal vectors are folded into one first. Each
label's vectors are cut into shards of limited size, each with its own graph, and every shard
is searched for the neighbours of every vector. The search beam widens until a sample compared
by brute force, large enough to hold many links, shows that enough were found; cosines are then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.llm.components import Forest, connected_components
from feedload.llm.graph import Graph
from feedload.llm.staging import Staging
from feedload.llm.vectors import matrix, unit, usable

SHARD_ROWS = 8192
FIRST_BEAM = 64
AUDITED = 256
AUDITED_LINKS = 1000
ENOUGH = 0.99


def _links(graph: Graph, queries: np.ndarray, own: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, row) pairs with cosine >= least, a few queries at a time.

    ``own`` is each query's own row, or -1; these pairs are left out, as any search finds them.

    A beam that holds links only may have missed some, so its query goes on with a wider one.
    All others do too while the audit fails. A beam as wide as a good part of the shard gives
    way to comparing the whole shard. The audit goes on until it has seen AUDITED_LINKS links or
    compared all queries; those compared keep their exact links.
    """

    def compare(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query, row = np.nonzero(queries[some] @ graph.units.T >= least)
        other = row != own[some[query]]
        return some[query[other]], row[other]

    left, beam = np.arange(len(queries)), FIRST_BEAM
    while len(left) and beam * 8 < len(graph.units):
        ids, near = graph.search(queries[left], beam)
        linked = near >= least
        done = ~linked.all(1)
        linked &= ids != own[left][:, None]
        order = np.random.default_rng(beam).permutation(np.flatnonzero(done))
        checked, true, hit = 0, 0, 0
        while checked < len(order) and true < AUDITED_LINKS:
            some = order[checked : checked + AUDITED]
            query, row = compare(left[some])
            yield query, row
            checked, true, hit = checked + len(some), true + len(query), hit + linked[some].sum()
        closed = np.zeros(len(left), bool)
        closed[order[:checked]] = True
        if hit >= ENOUGH * true:
            query, at = np.nonzero(linked & (done & ~closed)[:, None])
            yield left[query], ids[query, at]
            closed |= done
        left = left[~closed]
        beam *= 4
    for i in range(0, len(left), AUDITED):
        yield compare(left[i : i + AUDITED])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id (long), embedding (array of numbers) and label. n_links counts the
    other vectors found at a cosine of at least ``least``, component_id is the smallest vec_id
    that links lead to, and kept marks that one. Vectors that are null, zero or hold null or
    non-finite components, or whose label is null, link with nothing. Vectors of different
    length aren't compared. Repeated rows count as vectors of their own.
    """
    staging = Staging(vectors.sparkSession)
    rows = staging.keep(vectors.select("vec_id", F.when(usable("embedding"), F.col("embedding").cast("array<double>")).alias("vector"), "label"))
    real = rows.where("vector is not null and label is not null")
    folded = staging.keep(real.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    sizes = folded.groupBy("label", F.size("vector").alias("width")).agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    dealt = folded.withColumn("width", F.size("vector")).join(sizes, ["label", "width"])
    shard = F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")
    dealt = staging.keep(dealt.select("label", "width", "id", "copies", "vector", "shards", shard.alias("shard")))
    asked = dealt.select("label", "width", "id", "copies", "vector", F.col("shard").alias("asking"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    # Cells: the vectors of one shard asking another. The graph is built again for each of them.
    there = dealt.select("label", "width", "id", "copies", "vector", "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("asking"))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(there):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        queries, rows = asked["id"].to_numpy(), there["id"].to_numpy()
        ids, copies = np.concatenate([queries, rows]), there["copies"].to_numpy()
        exact, wanted = unit(matrix(there["vector"])), unit(matrix(asked["vector"]))
        forest, many = Forest(len(ids)), np.zeros(len(queries), np.int64)
        for a, b in _links(Graph(exact), wanted, pd.Index(rows).get_indexer(queries), least):
            np.add.at(many, a, copies[b])
            forest.link(a, b + len(queries))
        a, b = forest.links()
        counts = pd.DataFrame({"a": queries, "b": queries, "n": many})
        return pd.concat([counts[many > 0], pd.DataFrame({"a": ids[a], "b": ids[b], "n": 0})])

    cell = ["label", "width", "shard", "asking"]
    found = staging.keep(asked.groupBy(*cell).cogroup(there.groupBy(*cell)).applyInPandas(search, "a long, b long, n long"))
    joined = connected_components(found.select("a", "b"), staging).withColumnRenamed("node", "id")
    others = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = folded.join(joined, "id", "left").join(others, "id", "left")
    groups = staging.keep(
        groups.select("label", "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    found = rows.join(groups, ["label", "vector"], "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
