"""A Merkle manifest: one hash that commits to every row of a table, with a proof for each row.

Each row is hashed to a leaf. The leaves of a group (say, of one source), in the order of their
key, are hashed FAN_OUT at a time until one node remains, and the groups' last nodes in the same
way to the root. A row's proof is the list of its siblings on the way up; whoever has the row, its
proof and the root can check the row without the table.

The tree is an append log. Builders take aligned runs of BLOCK leaves and write each node once it is
complete, so every node comes after those below it. Where a node lies in its builder's log follows
from the sizes of the subtrees before it (see ``place``); proofs read their siblings by that address,
and no node stores a link. The builders' last nodes are the leaves of the next tier of builders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.staging import Staging

FAN_OUT = 16
LEVELS = 3  # in a builder's log, above its leaves


def row_hash(columns: dict[str, Column]) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and the value; - for null."""
    text = {name: c.cast("string") for name, c in columns.items()}
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text.values()]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def place(level: int, at: int, leaves: int) -> int:
    """Where the node number ``at`` of a level lies in the log of a tree with that many leaves.

    Before it come the nodes below it and below its elder siblings, those siblings, and the higher
    nodes that were complete by then. The last node of a level may have fewer leaves than others.
    """
    end = min((at + 1) * FAN_OUT**level, leaves)
    lower = sum(-(-end // FAN_OUT**k) for k in range(level))
    return lower + at + sum(at // FAN_OUT**k for k in range(1, LEVELS + 1))


def _heights(leaves: int, whole: bool) -> int:
    """The levels above the leaves: until one node is left, or all LEVELS in part of a larger tree."""
    if not whole:
        return LEVELS
    levels = 0
    while leaves > FAN_OUT**levels:
        levels += 1
    return levels


def build(leaves: Sequence[str], whole: bool) -> list[str]:
    """The log of one builder: all nodes over ``leaves``, each as soon as it is complete."""
    log: list[str] = []
    top = _heights(len(leaves), whole)
    open_: list[list[str]] = [[] for _ in range(top + 1)]
    for i, leaf in enumerate(leaves):
        node, last = leaf, i == len(leaves) - 1
        for level in range(top + 1):
            log.append(node)
            open_[level].append(node)
            if level == top or not (last or len(open_[level]) == FAN_OUT):
                break
            node, open_[level] = _hash("".join(open_[level])), []
    return log


class Proofs:
    """Reads the proofs of one builder's leaves from its log (a row with leaves, whole, log, path).

    A proof is a flat list: the joined siblings before and after the node, for each level upwards.
    """

    def __init__(self, row: pd.Series):
        self.log, self.leaves, self.first = row["log"], row["leaves"], row["block"] * FAN_OUT**LEVELS
        self.top, self.above = _heights(row["leaves"], row["whole"]), list(row["path"])
        self.known: dict[tuple[int, int], list[str]] = {}

    def path(self, at: int, level: int = 0) -> list[str]:
        if level == self.top:
            return self.above
        up = at // FAN_OUT
        if (level + 1, up) not in self.known:
            self.known[level + 1, up] = self.path(up, level + 1)
        count = -(-self.leaves // FAN_OUT**level)
        run = [self.log[place(level, i, self.leaves)] for i in range(up * FAN_OUT, min(up * FAN_OUT + FAN_OUT, count))]
        own = at % FAN_OUT
        return ["".join(run[:own]), "".join(run[own + 1 :]), *self.known[level + 1, up]]


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = _hash(before + leaf + after)
    return leaf


def _placed(rows: DataFrame, order: list[str], staging: Staging) -> DataFrame:
    """``rows`` with at: the place of each within its group, by ``order``."""
    spread = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    rows = staging.keep(spread.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    parts = rows.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("group", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("start"))
    return rows.join(starts, ["group", "part"]).withColumn("at", F.col("start") + F.col("row")).drop("start", "row", "part")


def _block(at: str) -> Column:
    return F.floor(F.col(at) / FAN_OUT**LEVELS).alias("block")


def _logs(nodes: DataFrame, staging: Staging) -> DataFrame:
    """(group, block, whole, leaves, log) from nodes (group, at, hash): one row per builder."""
    sizes = nodes.groupBy("group").agg((F.count("*") <= FAN_OUT**LEVELS).alias("whole"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows[["group", "block", "whole"]].head(1)
        log = build(rows.sort_values("at")["hash"].tolist(), bool(first["whole"].iloc[0]))
        return first.assign(leaves=len(rows), log=[log])

    dealt = nodes.join(sizes, "group").select("group", _block("at"), "whole", "at", "hash")
    # One struct as the key: by two columns, Spark would keep the join's shuffle, with all of a group in one task.
    return staging.keep(dealt.groupBy(F.struct("group", "block")).applyInPandas(run, "group string, block long, whole boolean, leaves int, log array<string>"))


def _tiers(nodes: DataFrame, staging: Staging) -> list[DataFrame]:
    """The builders' logs, from those over the leaves up to where each group has one node."""
    tiers = [_logs(nodes, staging)]
    while not (more := tiers[-1].where("not whole")).isEmpty():
        tiers.append(_logs(more.select("group", F.col("block").alias("at"), F.element_at("log", -1).alias("hash")), staging))
    return tiers


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """(group, top): the last node of each group."""
    return reduce(DataFrame.union, [logs.where("whole").select("group", F.element_at("log", -1).alias("top")) for logs in tiers])


def _with_paths(tiers: list[DataFrame], above: DataFrame, staging: Staging) -> DataFrame:
    """The lowest logs with path: the siblings from their last nodes up to the root.

    ``above`` has group and path, the siblings of each group's last node.
    """
    logs = tiers[-1].join(above, "group")
    for lower in reversed(tiers[:-1]):
        known = _leaf_paths(logs, staging).withColumnRenamed("at", "block")
        logs = lower.where("whole").join(above, "group").unionByName(lower.where("not whole").join(known, ["group", "block"]))
    return logs


def _leaf_paths(logs: DataFrame, staging: Staging) -> DataFrame:
    """(group, at, path) for the leaves of some logs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                proofs = Proofs(row)
                yield pd.DataFrame({"group": row["group"], "at": proofs.first + np.arange(row["leaves"]), "path": [proofs.path(i) for i in range(row["leaves"])]})

    return staging.keep(logs.mapInPandas(run, "group string, at long, path array<string>"))


def manifest(rows: DataFrame, columns: Sequence[str], group: str, key: str, changed: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``rows``: key, leaf, subroot, root, proof_sha256, folded_root, verified.

    A leaf is the hash of ``columns``. Leaves are ordered by ``key`` within each ``group``, and
    groups by name; nulls come first in both. Rows with equal keys are ordered by their leaves.
    subroot is the last node of the row's group. proof_sha256 is the hash of all siblings up to the
    root. folded_root is the root that the row leads to with these siblings, and verified whether it
    is the true one. To see what the proofs catch, ``changed`` gives new values for some columns:
    then the row as changed is folded, with the siblings of the table as it is. An empty table gives
    no rows. Columns not named are ignored.
    """
    staging = Staging(rows.sparkSession)
    values = {c: F.col(c) for c in columns}
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group")
    hashes = row_hash(values).alias("hash"), row_hash(values | (changed or {})).alias("now")
    leaves = staging.keep(_placed(staging.keep(rows.select(name, F.col(key).alias("key"), *hashes)), ["key", "hash"], staging))
    tiers = _tiers(leaves, staging)
    # The groups' last nodes are the leaves of one more tree, whose only group is the whole table.
    tops = staging.keep(_tops(tiers))
    groups = staging.keep(_placed(tops.select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("hash")), ["name"], staging))
    upper = _tiers(groups, staging)
    root = next((r["top"] for r in _tops(upper).collect()), None)
    over = rows.sparkSession.createDataFrame([("", [])], "group string, path array<string>")
    paths = groups.join(_leaf_paths(_with_paths(upper, over, staging), staging), ["group", "at"]).select(F.col("name").alias("group"), "path")

    def verify(leaves: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        proofs = Proofs(logs.iloc[0])
        paths = [proofs.path(at - proofs.first) for at in leaves["at"]]
        hashed, folded = [_hash("".join(path)) for path in paths], [fold(leaf, path) for leaf, path in zip(leaves["now"], paths)]
        return pd.DataFrame({"key": leaves["key"], "leaf": leaves["hash"], "subroot": logs["top"].iloc[0], "proof_sha256": hashed, "folded_root": folded})

    logs = _with_paths(tiers, paths, staging).join(tops, "group")
    asked = leaves.select("group", _block("at"), "at", F.col("key").cast("string"), "hash", "now")
    found = asked.groupBy("group", "block").cogroup(logs.groupBy("group", "block"))
    found = found.applyInPandas(verify, "key string, leaf string, subroot string, proof_sha256 string, folded_root string")
    typed = F.col("key").cast(leaves.schema["key"].dataType).alias(key)
    return found.select(typed, "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
