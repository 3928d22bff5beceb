"""Session settings and the shared working folder.

Loads write their stores, staged batches and checkpoints under a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read from the
session. Only a local session with no such setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the loads are designed for: adaptive execution (runtime join choice from measured
# shuffle sizes, skew splitting, partition coalescing) and UTC for anything zone-dependent.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution replace a sort-merge join by a hash join when every measured
    # post-shuffle partition of the build side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Prune the growing side of a semi join (stored fact keys) with a bloom filter of the
    # batch's keys before it is shuffled.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

_WORK_KEY = "spark.feedload.workDir"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """Root of the shared working folder (no trailing slash).

    Taken from ``spark.checkpoint.dir``; when unset on a local master, a temporary folder is
    made once per session and also set as the checkpoint folder. A cluster session without
    the setting is an error, since a machine-local folder would lose data with its executor.
    """
    chosen = spark.conf.get(_WORK_KEY, None)
    if chosen:
        return chosen
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="feedload-")
        spark.sparkContext.setCheckpointDir(root)
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_WORK_KEY, root)
    return root


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this context, Spark removes the shuffle files of each job when the job ends.

    Otherwise they stay until the driver happens to collect garbage, so a plan of many steps that
    are each written once would hold the shuffles of all of them on disk."""
    before = spark.conf.get(_CLEANUP_KEY, None)
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP_KEY) if before is None else spark.conf.set(_CLEANUP_KEY, before)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings that are still at their defaults."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
