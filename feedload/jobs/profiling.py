"""Profiling jobs over the landed feeds: file shapes, types, missing and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.jobs import sqltext as sq
from feedload.operators.profile import field_profile, file_shape, incomplete_rows, inferred_types, null_counts
from feedload.operators.quality import normalize_missing
from feedload.retail import CLIENT, FEEDS, VENTE
from feedload.sources.feeds import read_feed_table


def _normalized(spark: SparkSession, folder: str, spec) -> DataFrame:
    return normalize_missing(read_feed_table(spark, folder, spec), spec)


def sales_file_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Records and declared fields of every delivered sales file."""
    return file_shape(read_feed_table(spark, folder, VENTE), len(VENTE.fields))


def sales_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales field's inferred type (long, double or string) and non-missing values."""
    return inferred_types(_normalized(spark, folder, VENTE), VENTE.field_names)


def client_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per client field over all client records."""
    return null_counts(_normalized(spark, folder, CLIENT), CLIENT.field_names)


def incomplete_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Every client record with a missing field, optional fields included, and how many."""
    return incomplete_rows(_normalized(spark, folder, CLIENT), CLIENT.field_names)


def _all_feeds(spark: SparkSession, folder: str, exact: bool) -> DataFrame:
    out = None
    for spec in FEEDS:
        prof = field_profile(_normalized(spark, folder, spec), spec.field_names, exact=exact)
        prof = prof.select(F.lit(spec.name).alias("feed"), "*")
        out = prof if out is None else out.unionByName(prof)
    return out


def feed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the six feeds: records, missing, exact distinct values, longest value."""
    return _all_feeds(spark, folder, exact=True).withColumn("n_distinct", F.col("n_distinct").cast("bigint"))


def approximate_distinct_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the six feeds: distinct values estimated with HyperLogLog++ (2% relative
    standard deviation) in one pass, and the exact record count."""
    prof = _all_feeds(spark, folder, exact=False)
    return prof.select("feed", "column_name", F.col("n_distinct").cast("double").alias("approx_distinct"), "n_records")


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements of what each job returns, over the landed tables as views of their names.

SALES_FILE_SHAPES_SQL = """
SELECT file_name, min(batch_day) AS batch_day, count(*) AS n_records, CAST(7 AS INTEGER) AS n_columns
FROM feed_sale GROUP BY file_name
"""

SALES_FIELD_TYPES_SQL = f"""
WITH n AS ({sq.normalized("feed_sale", VENTE)})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS column_name,
  CASE WHEN count({f}) = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE {f} IS NOT NULL AND NOT (regexp_full_match({f}, '[+-]?[0-9]+')
                                                        AND TRY_CAST({f} AS BIGINT) IS NOT NULL)) = 0 THEN 'long'
       WHEN count(*) FILTER (WHERE {f} IS NOT NULL
                             AND NOT regexp_full_match({f}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count({f}) AS n_non_null
FROM n"""
    for f in VENTE.field_names
)

CLIENT_NULL_COUNTS_SQL = f"""
WITH n AS ({sq.normalized("feed_client", CLIENT)})
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, count(*) FILTER (WHERE {f} IS NULL) AS n_missing FROM n" for f in CLIENT.field_names
)

INCOMPLETE_CLIENTS_SQL = f"""
WITH n AS ({sq.normalized("feed_client", CLIENT)}),
m AS (SELECT file_name, line_no,
        CAST({" + ".join(f"CAST({f} IS NULL AS INTEGER)" for f in CLIENT.field_names)} AS INTEGER) AS n_missing
      FROM n)
SELECT * FROM m WHERE n_missing > 0
"""

FEED_PROFILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH n AS ({sq.normalized(s.source_table, s)})
""" + "\nUNION ALL\n".join(
        f"""SELECT '{s.name}' AS feed, '{f}' AS column_name, count(*) AS n_records,
  count(*) FILTER (WHERE {f} IS NULL) AS n_missing, count(DISTINCT {f}) AS n_distinct,
  CAST(max(length({f})) AS INTEGER) AS max_length FROM n"""
        for f in s.field_names
    )
    + ")"
    for s in FEEDS
)
