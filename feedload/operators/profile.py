"""Profiles of feed records: shape, inferred types, missing values, distinct values.

Every profile is one aggregation pass over the records. Per-field results are computed as
one wide row of aggregates and turned into one row per field with ``unpivot``, so a profile
of any number of fields costs one scan, not one job per field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.functions.convert import DOUBLE_PATTERN, INTEGER_PATTERN
from feedload.functions.missing import count_missing


def _unpivot(wide: DataFrame, fields: Sequence[str], measures: Sequence[str], fixed: Sequence[str] = ()) -> DataFrame:
    """Turn columns ``<field>__<measure>`` into one row per field with one column per measure."""
    structs = [
        F.struct(F.lit(f).alias("column_name"), *[F.col(f"{f}__{m}").alias(m) for m in measures]).alias(f"__{i}")
        for i, f in enumerate(fields)
    ]
    packed = wide.select(*fixed, F.explode(F.array(*structs)).alias("__p"))
    return packed.select(*fixed, "__p.*")


def file_shape(records: DataFrame, n_fields: int) -> DataFrame:
    """Records and declared fields of every file."""
    return records.groupBy("file_name").agg(
        F.min("batch_day").alias("batch_day"),
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.lit(n_fields).cast("int").alias("n_columns"),
    )


def _is_long(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def inferred_types(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per field: non-null values and the narrowest type all of them fit (long, double, string)."""
    aggs = []
    for f in fields:
        c = F.col(f)
        aggs += [
            F.count(c).alias(f"{f}__n_non_null"),
            F.count_if(c.isNotNull() & ~_is_long(c)).alias(f"{f}__not_long"),
            F.count_if(c.isNotNull() & ~c.rlike(DOUBLE_PATTERN)).alias(f"{f}__not_double"),
        ]
    long_form = _unpivot(records.agg(*aggs), fields, ["n_non_null", "not_long", "not_double"])
    kind = (
        F.when(F.col("n_non_null") == 0, F.lit("string"))
        .when(F.col("not_long") == 0, F.lit("long"))
        .when(F.col("not_double") == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return long_form.select("column_name", kind.alias("inferred_type"), F.col("n_non_null").cast("bigint"))


def null_counts(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per field: records where it is null."""
    wide = records.agg(*[F.count_if(F.col(f).isNull()).alias(f"{f}__n_missing") for f in fields])
    out = _unpivot(wide, fields, ["n_missing"])
    return out.select("column_name", F.col("n_missing").cast("bigint"))


def incomplete_rows(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Records with at least one null field, with how many."""
    n = count_missing(fields).cast("int")
    return records.select("file_name", "line_no", n.alias("n_missing")).where(F.col("n_missing") > 0)


def field_profile(records: DataFrame, fields: Sequence[str], exact: bool = True, rsd: float = 0.02) -> DataFrame:
    """Per field: records, nulls, distinct non-null values (exact, or HyperLogLog++ within
    ``rsd`` relative standard deviation) and the longest value in characters."""
    aggs = [F.count(F.lit(1)).alias("__n_records")]
    for f in fields:
        c = F.col(f)
        distinct = F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__n_missing"),
            distinct.alias(f"{f}__n_distinct"),
            F.max(F.char_length(c)).alias(f"{f}__max_length"),
        ]
    wide = records.agg(*aggs)
    out = _unpivot(wide, fields, ["n_missing", "n_distinct", "max_length"], fixed=["__n_records"])
    return out.select(
        "column_name",
        F.col("__n_records").cast("bigint").alias("n_records"),
        F.col("n_missing").cast("bigint"),
        F.col("n_distinct"),
        F.col("max_length").cast("int"),
    )
