"""Plain Parquet sinks outside the ODS store: by-batch appends and empty tables.

``append_batches`` appends rows to a table partitioned by batch, binding columns by name, and
overwrites only the partitions present in the rows, so retrying an append replaces what the
first attempt wrote instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedload.sources.store import PACKED


def append_batches(rows: DataFrame, path: str, columns: Sequence[str], partition_by: str) -> None:
    """Append ``rows`` by column name; partitions of ``partition_by`` present in ``rows`` are
    replaced, all others are left as they are."""
    missing = [c for c in [*columns, partition_by] if c not in rows.columns]
    if missing:
        raise ValueError(f"rows lack columns {missing}")
    (
        rows.select(*columns, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**PACKED)
        .partitionBy(partition_by)
        .parquet(path)
    )


def create_empty_table(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Create (or replace) a table with no rows that keeps its schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
