"""Jobs over landed feed records: normalisation, record checks, duplicates, previews.

Each job reads the landed tables in ``folder`` and returns one row per record (or per group),
computed with column expressions and, for duplicates, one aggregate and one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.jobs import sqltext as sq
from feedload.operators.quality import (
    REASON,
    clean_feed,
    conform_to_schema,
    normalize_missing,
    row_hashes,
    split_duplicates,
    split_nulls,
    typed_name,
    typed_output,
)
from feedload.retail import CLIENT, FEEDS, PRODUIT, VENTE
from feedload.sources.feeds import read_feed_table
from feedload.spec import BATCH_DAY, EXTRA_FIELDS, FILE_NAME, LINE_NO


def normalized_client_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every client record with empty fields and missing-value tokens turned into nulls."""
    rec = normalize_missing(read_feed_table(spark, folder, CLIENT), CLIENT)
    return rec.select(FILE_NAME, LINE_NO, *CLIENT.field_names)


def product_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Every product record with the number of missing business fields and whether it is complete."""
    rec = normalize_missing(read_feed_table(spark, folder, PRODUIT), PRODUIT)
    return split_nulls(rec, PRODUIT.field_names).select(FILE_NAME, LINE_NO, "complete", "n_missing")


def client_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Every client record and whether it is complete, the optional postal code exempted."""
    rec = normalize_missing(read_feed_table(spark, folder, CLIENT), CLIENT)
    return split_nulls(rec, CLIENT.required_fields).select(FILE_NAME, LINE_NO, "complete")


def client_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Client postal codes kept as text: leading zeros stay, missing values are null."""
    rec = normalize_missing(read_feed_table(spark, folder, CLIENT), CLIENT)
    return rec.select(FILE_NAME, LINE_NO, F.col("cd_postal_client").cast("string"))


def conformed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales record converted to the target types, with BAD_TYPE or TOO_LONG flagged."""
    rec = normalize_missing(read_feed_table(spark, folder, VENTE), VENTE)
    out = conform_to_schema(rec, VENTE)
    return out.select(FILE_NAME, LINE_NO, *typed_output(out, VENTE), "status")


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of any feed that carried more fields than its schema."""
    parts = []
    for spec in FEEDS:
        rec = read_feed_table(spark, folder, spec)
        parts.append(
            rec.where(F.col(EXTRA_FIELDS).isNotNull()).select(
                F.lit(spec.name).alias("feed"), FILE_NAME, LINE_NO, EXTRA_FIELDS
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Every client record, normalised, with its first failing check (or null)."""
    out = clean_feed(read_feed_table(spark, folder, CLIENT), CLIENT)
    return out.select(FILE_NAME, LINE_NO, BATCH_DAY, *CLIENT.field_names, REASON)


def cleaned_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every product record with typed prices and its first failing check (or null)."""
    out = clean_feed(read_feed_table(spark, folder, PRODUIT), PRODUIT)
    return out.select(FILE_NAME, LINE_NO, BATCH_DAY, *typed_output(out, PRODUIT), REASON)


def cleaned_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line with typed fields and its first failing check (or null)."""
    out = clean_feed(read_feed_table(spark, folder, VENTE), VENTE)
    return out.select(FILE_NAME, LINE_NO, BATCH_DAY, *typed_output(out, VENTE), REASON)


def sales_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Within each sales batch day, the first of every group of identical records is kept and
    every other copy points at it. Fields compare as normalised text, missing equal to missing."""
    rec = normalize_missing(read_feed_table(spark, folder, VENTE), VENTE)
    # The result names records only, so 128 bits of hash stand for their values on the way.
    rec = rec.select(FILE_NAME, LINE_NO, BATCH_DAY, *row_hashes(VENTE.field_names))
    out = split_duplicates(rec, ["a", "b"])
    return out.select(FILE_NAME, LINE_NO, "is_duplicate", "kept_file_name", "kept_line_no")


def client_file_heads(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` records of every client file, as raw text."""
    rec = read_feed_table(spark, folder, CLIENT)
    return rec.where(F.col(LINE_NO) <= n).select(FILE_NAME, LINE_NO, *CLIENT.field_names)


__all__ = [
    "normalized_client_records",
    "product_completeness",
    "client_completeness",
    "client_postal_codes",
    "conformed_sales",
    "malformed_records",
    "cleaned_clients",
    "cleaned_products",
    "cleaned_sales",
    "sales_duplicate_groups",
    "client_file_heads",
    "typed_name",
]


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements of what each job returns, over the landed tables as views of their names.

NORMALIZED_CLIENT_RECORDS_SQL = f"""
SELECT file_name, line_no, {", ".join(f"{sq.norm(f)} AS {f}" for f in CLIENT.field_names)}
FROM feed_client
"""

PRODUCT_COMPLETENESS_SQL = f"""
WITH n AS ({sq.normalized("feed_product", PRODUIT)})
SELECT file_name, line_no,
  ({" + ".join(f"CAST({f} IS NULL AS INTEGER)" for f in PRODUIT.field_names)}) = 0 AS complete,
  CAST({" + ".join(f"CAST({f} IS NULL AS INTEGER)" for f in PRODUIT.field_names)} AS INTEGER) AS n_missing
FROM n
"""

CLIENT_COMPLETENESS_SQL = f"""
WITH n AS ({sq.normalized("feed_client", CLIENT)})
SELECT file_name, line_no, NOT ({" OR ".join(f"{f} IS NULL" for f in CLIENT.required_fields)}) AS complete
FROM n
"""

CLIENT_POSTAL_CODES_SQL = f"""
SELECT file_name, line_no, {sq.norm("cd_postal_client")} AS cd_postal_client FROM feed_client
"""

CONFORMED_SALES_SQL = f"""
WITH n AS ({sq.normalized("feed_sale", VENTE)}),
t AS (SELECT *, {sq.typed_select(VENTE)} FROM n)
SELECT file_name, line_no, id_vente, cd_produit, t_dt_vente AS dt_vente, id_client,
  t_qte_vente AS qte_vente, t_prix_achat AS prix_achat, t_prix_vente AS prix_vente,
  CASE WHEN (dt_vente IS NOT NULL AND t_dt_vente IS NULL) OR (qte_vente IS NOT NULL AND t_qte_vente IS NULL)
         OR (prix_achat IS NOT NULL AND t_prix_achat IS NULL) OR (prix_vente IS NOT NULL AND t_prix_vente IS NULL)
       THEN 'BAD_TYPE'
       WHEN length(id_vente) > 50 OR length(cd_produit) > 50 OR length(id_client) > 50 THEN 'TOO_LONG' END AS status
FROM t
"""

MALFORMED_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS feed, file_name, line_no, extra_fields FROM {s.source_table} WHERE extra_fields IS NOT NULL"
    for s in FEEDS
)

CLEANED_CLIENTS_SQL = f"""
SELECT file_name, line_no, batch_day, {", ".join(CLIENT.field_names)}, reason
FROM ({sq.cleaned("feed_client", CLIENT)})
"""

CLEANED_PRODUCTS_SQL = f"""
SELECT file_name, line_no, batch_day, cd_produit, nom_produit, t_prix_achat_produit AS prix_achat_produit,
  t_prix_vente_produit AS prix_vente_produit, cd_sous_categorie, reason
FROM ({sq.cleaned("feed_product", PRODUIT)})
"""

CLEANED_SALES_SQL = f"""
SELECT file_name, line_no, batch_day, id_vente, cd_produit, t_dt_vente AS dt_vente, id_client,
  t_qte_vente AS qte_vente, t_prix_achat AS prix_achat, t_prix_vente AS prix_vente, reason
FROM ({sq.cleaned("feed_sale", VENTE)})
"""

SALES_DUPLICATE_GROUPS_SQL = f"""
WITH n AS ({sq.normalized("feed_sale", VENTE)}),
g AS (
  SELECT *, FIRST_VALUE(file_name) OVER w AS kept_file_name, FIRST_VALUE(line_no) OVER w AS kept_line_no,
    ROW_NUMBER() OVER w AS rn
  FROM n
  WINDOW w AS (PARTITION BY batch_day, {", ".join(VENTE.field_names)} ORDER BY file_name, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT file_name, line_no, rn > 1 AS is_duplicate, kept_file_name, kept_line_no FROM g
"""

CLIENT_FILE_HEADS_SQL = f"""
SELECT file_name, line_no, {", ".join(CLIENT.field_names)} FROM feed_client WHERE line_no <= 5
"""
