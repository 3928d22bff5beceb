"""Cutting a table into shards of limited size by extendible hashing.

Each row has a hash. A directory indexed by the first bits of the hash points to shards; a
shard that exceeds the byte limit is split on one more bit, and only that one, until all fit.
The directory is worked out on sums per directory entry, not on rows, so the table itself is
read once for the sums and once to be dealt out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.staging import Staging

HASH_BITS = 64
FINER_BITS = 6


def _prefix(bits: Column | str, length: Column) -> Column:
    """The first ``length`` bits; two shifts, since a shift by 64 would shift by nothing."""
    return F.call_function("shiftrightunsigned", F.shiftrightunsigned(bits, 1), (HASH_BITS - 1 - length).cast("int"))


def _directory(hashed: DataFrame, depth: int, limit_bytes: int) -> DataFrame:
    """For each entry of ``depth`` hash bits its shard; open: the entry alone is still too large.

    A bucket of k leading bits is a shard when it fits and the bucket one bit shorter doesn't.
    One whose rows all have the same hash can't be split and is a shard as well.
    """
    entries = hashed.groupBy(_prefix("hash", F.lit(depth)).alias("entry")).agg(
        F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    levels = entries.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    levels = levels.withColumn("bits", _prefix("low", F.col("k")))
    buckets = levels.groupBy("k", "bits").agg(
        F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    ends = (F.col("shard_bytes") <= limit_bytes) | (F.col("low") == F.col("high"))
    found = levels.select("entry", "k", "bits").join(buckets.select("k", "bits", "shard_bytes", ends.alias("ends")), ["k", "bits"])
    first = F.min(F.when(F.col("ends") | (F.col("k") == depth), F.struct("k", "bits", "shard_bytes", "ends")))
    name = F.when(F.col("s.k") == 0, F.lit("")).otherwise(F.expr("lpad(bin(s.bits), s.k, '0')"))
    return found.groupBy("entry").agg(first.alias("s")).select("entry", name.alias("shard"), "s.shard_bytes", (~F.col("s.ends")).alias("open"))


def assign_shards(rows: DataFrame, size: Column, limit_bytes: int, keys: list[str] | None = None) -> DataFrame:
    """``rows`` with shard (its hash bits as text), shard_bytes and shard_fits added.

    ``size`` is a row's size in bytes (null: 0). Rows are dealt by a hash of ``keys``, by default
    of all columns, so only fully equal rows are sure to share a shard. shard_fits is false
    where one row, or rows of one hash value, exceed the limit by themselves. Columns of
    ``rows`` with these three names are replaced. A table within the limit is one shard named
    by the empty text; an empty table gives an empty result.
    """
    staging = Staging(rows.sparkSession)
    rows = rows.drop("shard", "shard_bytes", "shard_fits")
    hashed = rows.withColumns({"_hash": F.xxhash64(*(keys or rows.columns)), "_bytes": F.coalesce(size.cast("long"), F.lit(0))})
    narrow = staging.keep(hashed.select(F.col("_hash").alias("hash"), F.col("_bytes").alias("bytes")))
    total = narrow.agg(F.sum("bytes")).first()[0] or 0
    depth = min(HASH_BITS - 1, math.ceil(math.log2(max(1, total / limit_bytes))) + FINER_BITS)
    found, left = F.lit(None), narrow
    while True:
        directory = staging.keep(_directory(left, depth, limit_bytes))
        closed = directory.where("not open").select(F.col("entry").alias(f"_at{depth}"), F.struct("shard", "shard_bytes").alias(f"_s{depth}"))
        hashed = hashed.withColumn(f"_at{depth}", _prefix("_hash", F.lit(depth))).join(closed, f"_at{depth}", "left")
        found = F.coalesce(found, F.col(f"_s{depth}"))
        large = directory.where("open").select("entry")
        if depth == HASH_BITS - 1 or large.isEmpty():
            break
        left = left.withColumn("entry", _prefix("hash", F.lit(depth))).join(large, "entry", "left_semi").drop("entry")
        depth = min(HASH_BITS - 1, depth + FINER_BITS)
    hashed = hashed.withColumn("_found", found)
    return hashed.select(*rows.columns, "_found.shard", "_found.shard_bytes", (F.col("_found.shard_bytes") <= limit_bytes).alias("shard_fits"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard as one folder with one Parquet file below ``path``."""
    assigned.withColumn("shard", F.concat(F.lit("b"), "shard")).repartition("shard").write.partitionBy("shard").parquet(path)
