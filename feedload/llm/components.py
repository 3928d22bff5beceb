"""Connected components of a distributed list of links, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.llm.staging import Staging


class Forest:
    """Union-find over the rows of one task; turns any number of links into at most n - 1."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from each row that isn't a root to its root."""
        rows = np.flatnonzero(self.root != np.arange(len(self.root)))
        return rows, self.root[rows]


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """(node, component) for every node in ``links`` (a long, b long); component: its smallest node.

    In each round every node joins the first of its neighbours and itself in a fixed order, and
    the links are rewritten between the joined nodes. The order is by id at first, then by a hash
    that changes each round, which shrinks chains by a constant share. Only aggregates with
    map-side combining and joins on staged tables are used, so a node with many links is one
    row after combining, and its links are spread by adaptive skew handling. Nodes without a
    link to another node do not appear; an empty input gives an empty result.
    """
    apart = staging.keep(links.select("a", "b").where("a <> b").distinct())
    joined: DataFrame | None = None
    turn = 0
    while joined is None or not apart.isEmpty():
        both = apart.union(apart.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = (lambda c: F.col(c)) if turn == 0 else (lambda c, seed=turn: F.xxhash64(c, F.lit(seed)))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order("b").alias("at"), F.col("b").alias("id"))).alias("first"))
        own = F.struct(order("node").alias("at"), F.col("node").alias("id"))
        step = staging.keep(step.select("node", F.least("first", own)["id"].alias("to")))
        rest = staging.keep(
            apart.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        if joined is None:
            after = step
        else:
            further = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
            after = staging.keep(joined.join(further, "to", "left").select("node", F.coalesce("next", "to").alias("to")))
            staging.drop(joined, step)
        staging.drop(apart)
        joined, apart, turn = after, rest, turn + 1
    smallest = staging.keep(joined.groupBy("to").agg(F.min("node").alias("component")))
    return joined.join(smallest, "to").select("node", "component")
