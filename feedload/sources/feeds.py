"""Landed feed tables: one row per delivered file record, every field as raw text.

A landed table holds ``file_name``, ``line_no`` and ``batch_day``, the business fields as they
were split from the file, and ``extra_fields`` for text past the last expected field. Reading
is column-pruned and the batch-day filter reaches the Parquet scan, so loading one day reads
only the row groups that can hold it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.spec import BATCH_DAY, EXTRA_FIELDS, FILE_NAME, LINE_NO, FeedSpec


def table_path(folder: str, table: str) -> str:
    """Path of a landed table in ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields partitions for less than half of the cores.

    A small table stored as one row group is read by a single task, and every narrow step
    after it (normalisation, conversion) would run on one core. Large inputs are returned
    unchanged, with no extra shuffle. They needn't have a partition for every core: Spark sizes
    partitions to the cores but may pack files more tightly, though never to less than half as many.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    if FILE_NAME in df.columns and LINE_NO in df.columns:
        # Hash partitioning on the record identity spreads rows evenly without the sort that a
        # round-robin repartition needs to stay deterministic.
        return df.repartition(parallelism, FILE_NAME, LINE_NO)
    return df.repartition(parallelism)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Any table of the landing folder, as stored."""
    return spark.read.parquet(table_path(folder, table))


def read_feed_table(
    spark: SparkSession,
    folder: str,
    spec: FeedSpec,
    days: Iterable[str | dt.date] | None = None,
) -> DataFrame:
    """The landed records of a feed, optionally only those of the given batch days.

    Columns: file_name, line_no, batch_day, the spec's fields in order, extra_fields.
    """
    df = spark.read.parquet(table_path(folder, spec.source_table))
    missing = [c for c in [FILE_NAME, LINE_NO, BATCH_DAY, *spec.field_names, EXTRA_FIELDS] if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.source_table} lacks columns {missing}")
    df = df.select(FILE_NAME, LINE_NO, BATCH_DAY, *spec.field_names, EXTRA_FIELDS)
    if days is not None:
        wanted = sorted({as_date(d) for d in days})
        df = df.where(F.col(BATCH_DAY).isin(wanted))
    return spread(df)


def batch_days(spark: SparkSession, folder: str, specs: Iterable[FeedSpec]) -> list[dt.date]:
    """The distinct batch days found in the given feeds, ascending.

    Only the day column is read and the days are aggregated on the executors; the result is
    one value per day, which is what the driver needs to schedule the loads.
    """
    frames = [spark.read.parquet(table_path(folder, s.source_table)).select(BATCH_DAY) for s in specs]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    rows = union.where(F.col(BATCH_DAY).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)
