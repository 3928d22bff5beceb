"""Relational databases through Spark's JDBC source and sink.

Appending binds columns by name. Reading back splits the table into parallel ranges of a
numeric, date or timestamp column: Spark's first and last ranges are open-ended, so no row is
missed at the edges, and every row falls into exactly one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` to ``table``; the table's columns are matched by name."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int | str,
    upper: int | str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries over ``column`` between the
    bounds (rows outside them land in the first or last range)."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
