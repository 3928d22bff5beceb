"""Jobs that run the merge and integrity operators on one batch day against the stored state.

For a day *D*, the batch is the records of *D* that survive every check of the load, taken
from the classified batch the load wrote, and the stored state is the ODS as it stood at the
end of the day before (rebuilt from the history). The operators then answer what the merge of
*D* does: which keys are new, which changed and in which fields, what expires and what is
appended, and which sales keys are already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.jobs.common import LAST_DAY, fresh_store, full_store
from feedload.jobs.loading import LOAD_WITH
from feedload.jobs import sqltext as sq
from feedload.operators.integrity import ORPHAN_PARENT, check_foreign_keys, parent_first_days
from feedload.operators.merge import (
    OUTCOME,
    add_audit_columns,
    append_new_versions,
    changed_fields,
    changed_rows,
    changed_rows_custom,
    compare_side_by_side,
    expire_versions,
    key_match,
    moved_condition,
    new_dimension_rows,
)
from feedload.operators.quality import REASON, clean_feed, first_in_group, is_kept
from feedload.retail import CLIENT, PRODUIT, SOUS_CATEGORIE, VENTE
from feedload.sources.feeds import read_feed_table
from feedload.sources.sinks import append_batches
from feedload.sources.store import Scratch, stored_columns
from feedload.spec import BATCH_DAY, BL_LIGNE_ACTIVE, FILE_NAME, KEY_CONFLICT, LINE_NO, NEW, SKIPPED


def surviving_clients(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Client records of ``day`` that the load merges (they pass every check)."""
    staged = full_store(spark, folder, CLIENT).read_classified(CLIENT, [day])
    return staged.where(F.col(REASON).isNull()).select(FILE_NAME, LINE_NO, BATCH_DAY, *CLIENT.field_names)


def clients_before(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """The client table as the load left it at the end of the day before ``day``."""
    return full_store(spark, folder, CLIENT).read_as_of(CLIENT, day - dt.timedelta(days=1))


def client_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """For each merged last-day client record with an active stored version: the fields that
    differ (in schema order) and whether any does."""
    b, s = surviving_clients(spark, folder), clients_before(spark, folder)
    pairs = key_match(b, s.where(F.col(BL_LIGNE_ACTIVE) == 1), CLIENT.key)
    out = pairs.select(
        F.col(f"b.{FILE_NAME}"),
        F.col(f"b.{LINE_NO}"),
        F.col("b.id_client"),
        changed_fields("b", "t", CLIENT.tracked).alias("changed_fields"),
    )
    return out.withColumn("changed", F.size("changed_fields") > 0)


def new_client_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Last-day client records whose key has no active stored version."""
    b, s = surviving_clients(spark, folder), clients_before(spark, folder)
    return new_dimension_rows(b, s, CLIENT).select(FILE_NAME, LINE_NO, "id_client")


def changed_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Last-day client records whose active stored version differs in a tracked field."""
    b, s = surviving_clients(spark, folder), clients_before(spark, folder)
    return changed_rows(b, s, CLIENT).select(FILE_NAME, LINE_NO, "id_client")


def expired_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The stored client table with every row of a last-day changed key deactivated."""
    b, s = surviving_clients(spark, folder), clients_before(spark, folder)
    return expire_versions(s, changed_rows(b, s, CLIENT), CLIENT).select(*stored_columns(CLIENT))


def clients_with_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The expired client table plus each changed last-day record as its key's active version."""
    b, s = surviving_clients(spark, folder), clients_before(spark, folder)
    changed = changed_rows(b, s, CLIENT)
    expired = expire_versions(s, changed, CLIENT).select(*stored_columns(CLIENT))
    return append_new_versions(expired, add_audit_columns(changed, CLIENT), CLIENT)


def clients_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Each merged last-day client record next to its active stored version, field by field."""
    b, s = surviving_clients(spark, folder), clients_before(spark, folder)
    return compare_side_by_side(b, s, CLIENT)


def moved_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Last-day client records whose city or postal code differs from the active version."""
    b, s = surviving_clients(spark, folder), clients_before(spark, folder)
    out = changed_rows_custom(b, s, CLIENT, moved_condition(("ville_client", "cd_postal_client")))
    return out.select(FILE_NAME, LINE_NO, "id_client", "ville_client", "cd_postal_client")


def client_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Client records that lose a key conflict to a later surviving record of the same day."""
    staged = full_store(spark, folder, CLIENT).read_classified(CLIENT)
    survivors = staged.where(F.col(REASON).isNull() | (F.col(REASON) == KEY_CONFLICT))
    marked = first_in_group(survivors, [BATCH_DAY, "id_client"], last=True, prefix="winner_")
    return marked.where(~is_kept(prefix="winner_")).select(
        FILE_NAME, LINE_NO, "id_client", "winner_file_name", "winner_line_no"
    )


# ---------------------------------------------------------------------------- sales keys


def surviving_sales(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Sales lines of ``day`` that pass every check of the load, parents included."""
    staged = full_store(spark, folder).read_classified(VENTE, [day])
    return staged.where(F.col(OUTCOME).isin(NEW, SKIPPED))


def sales_key_matches(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Each valid last-day sales line with the number of stored fact rows sharing its key."""
    store = full_store(spark, folder)
    b = surviving_sales(spark, folder, day).select(FILE_NAME, LINE_NO, "id_vente", "cd_produit")
    keys = store.read_fact(VENTE, before=day).groupBy("id_vente", "cd_produit").agg(F.count(F.lit(1)).alias("n"))
    out = key_match(b, keys, VENTE.key, how="left").select(
        F.col(f"b.{FILE_NAME}"),
        F.col(f"b.{LINE_NO}"),
        F.col("b.id_vente"),
        F.col("b.cd_produit"),
        F.coalesce(F.col("t.n"), F.lit(0)).cast("bigint").alias("n_matches"),
    )
    return out.withColumn("matched", F.col("n_matches") > 0)


def new_sales_keys(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Valid last-day sales lines whose key is absent from the whole stored fact."""
    store = full_store(spark, folder)
    b = surviving_sales(spark, folder, day)
    stored = store.read_fact(VENTE, before=day).select(*VENTE.key)
    return b.join(stored, list(VENTE.key), "left_anti").select(FILE_NAME, LINE_NO, "id_vente", "cd_produit")


def append_new_sales(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Append the last day's new sales to a copy of the fact as it stood before, by column name
    and with the columns supplied in reverse order, retry the append once, and read it back."""
    store = full_store(spark, folder)
    fresh = fresh_store(spark, "append")
    target, scratch = fresh.path("ods_vente"), Scratch(spark, fresh.path("_scratch"))
    cols = stored_columns(VENTE)
    before = store.read_fact(VENTE, before=day, with_day=True)
    append_batches(before, target, cols, BATCH_DAY)
    b = surviving_sales(spark, folder, day)
    stored = store.read_fact(VENTE, before=day).select(*VENTE.key)
    new = b.join(stored, list(VENTE.key), "left_anti")
    # Found once, for both appends.
    stamped = scratch.keep(add_audit_columns(new, VENTE).withColumn(BATCH_DAY, F.to_date("dt_insertion")))
    reversed_cols = stamped.select(*reversed(stamped.columns))
    append_batches(reversed_cols, target, cols, BATCH_DAY)
    append_batches(reversed_cols, target, cols, BATCH_DAY)
    scratch.clear()
    return spark.read.parquet(target).select(*cols)


# ---------------------------------------------------------------------------- parents


def _product_candidates(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = clean_feed(read_feed_table(spark, folder, PRODUIT), PRODUIT)
    return cleaned.where(F.col(REASON).isNull())


def _checked_products(spark: SparkSession, folder: str) -> DataFrame:
    store = full_store(spark, folder, SOUS_CATEGORIE)
    parents = {"SOUS_CATEGORIE": parent_first_days(store.read_dimension(SOUS_CATEGORIE), "cd_sous_categorie")}
    return check_foreign_keys(_product_candidates(spark, folder), PRODUIT.foreign_keys, parents)


def orphan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean product records whose sub-category has no active row after that day's loads."""
    return _checked_products(spark, folder).where(F.col(REASON) == "ORPHAN").select(
        FILE_NAME, LINE_NO, "cd_sous_categorie"
    )


def products_with_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Clean product records whose sub-category has an active row, each record once."""
    return _checked_products(spark, folder).where(F.col(REASON).isNull()).select(
        FILE_NAME, LINE_NO, "cd_produit", "cd_sous_categorie"
    )


def sales_parent_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sales line with the first parent it fails: PRODUIT, else CLIENT, else null."""
    store = full_store(spark, folder, PRODUIT, CLIENT)
    scratch = Scratch(spark, fresh_store(spark, "parents").path("_scratch"))
    cleaned = clean_feed(read_feed_table(spark, folder, VENTE), VENTE, keep=scratch.keep_few).where(F.col(REASON).isNull())
    cleaned = scratch.keep(cleaned.select(FILE_NAME, LINE_NO, BATCH_DAY, REASON, *[fk.column for fk in VENTE.foreign_keys]))
    parents = {
        "PRODUIT": parent_first_days(store.read_dimension(PRODUIT), "cd_produit"),
        "CLIENT": parent_first_days(store.read_dimension(CLIENT), "id_client"),
    }
    checked = check_foreign_keys(cleaned, VENTE.foreign_keys, parents, scratch.keep_few)
    return checked.select(FILE_NAME, LINE_NO, F.col(ORPHAN_PARENT).alias("failed_parent"))


# ---------------------------------------------------------------------------- audit columns


def stamped_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clean client records with file name, batch time, active flag and job name."""
    cleaned = clean_feed(read_feed_table(spark, folder, CLIENT), CLIENT)
    return add_audit_columns(cleaned.where(F.col(REASON).isNull()), CLIENT)


def stamped_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales records, typed, with file name, batch time and job name."""
    cleaned = clean_feed(read_feed_table(spark, folder, VENTE), VENTE)
    return add_audit_columns(cleaned.where(F.col(REASON).isNull()), VENTE)


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements of what each job returns, over the landed tables as views of their names.

STAMPED_CLIENTS_SQL = f"""
SELECT {", ".join(CLIENT.field_names)}, file_name AS lb_nom_fichier, CAST(batch_day AS TIMESTAMP) AS dt_insertion,
  1 AS bl_ligne_active, 'CLIENT' AS lb_job_name
FROM ({sq.cleaned("feed_client", CLIENT)}) WHERE reason IS NULL
"""

STAMPED_SALES_SQL = f"""
SELECT id_vente, cd_produit, t_dt_vente AS dt_vente, id_client, t_qte_vente AS qte_vente, t_prix_achat AS prix_achat,
  t_prix_vente AS prix_vente, file_name AS lb_nom_fichier, CAST(batch_day AS TIMESTAMP) AS dt_insertion,
  'VENTE' AS lb_job_name
FROM ({sq.cleaned("feed_sale", VENTE)}) WHERE reason IS NULL
"""

# The merge of the last day, stated over the replay of every batch day (see jobs.sqltext):
# B is the last day's merged client records, S the client table at the end of the day before.
_B_CLIENTS = f"(SELECT * FROM client_rec WHERE batch_day = DATE '{LAST_DAY}' AND outcome IN ('NEW', 'CHANGED', 'UNCHANGED'))"
_S_CLIENTS = f"""(SELECT {', '.join(stored_columns(CLIENT)[:-2])},
    CASE WHEN dt_insertion = max(dt_insertion) OVER (PARTITION BY id_client) THEN 1 ELSE 0 END AS bl_ligne_active,
    lb_job_name
  FROM client_rows WHERE dt_insertion < TIMESTAMP '{LAST_DAY} 00:00:00')"""
_PAIRS = f"{_B_CLIENTS} b JOIN {_S_CLIENTS} s ON b.id_client = s.id_client AND s.bl_ligne_active = 1"
_DIFFERS = " OR ".join(f"b.{c} IS DISTINCT FROM s.{c}" for c in CLIENT.tracked)

CLIENT_CHANGE_FLAGS_SQL = LOAD_WITH + f"""
SELECT b.file_name, b.line_no, b.id_client,
  list_filter([{', '.join(f"CASE WHEN b.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in CLIENT.tracked)}], lambda x: x IS NOT NULL)
    AS changed_fields,
  ({_DIFFERS}) AS changed
FROM {_PAIRS}
"""

NEW_CLIENT_KEYS_SQL = LOAD_WITH + f"""
SELECT b.file_name, b.line_no, b.id_client FROM {_B_CLIENTS} b
WHERE b.id_client NOT IN (SELECT id_client FROM {_S_CLIENTS} WHERE bl_ligne_active = 1)
"""

CHANGED_CLIENTS_SQL = LOAD_WITH + f"SELECT b.file_name, b.line_no, b.id_client FROM {_PAIRS} WHERE {_DIFFERS}"

_EXPIRED = f"""SELECT {', '.join(stored_columns(CLIENT)[:-2])},
  CASE WHEN id_client IN (SELECT b.id_client FROM {_PAIRS} WHERE {_DIFFERS}) THEN 0 ELSE bl_ligne_active END AS bl_ligne_active,
  lb_job_name
FROM {_S_CLIENTS}"""

EXPIRED_CLIENTS_SQL = LOAD_WITH + _EXPIRED

CLIENTS_WITH_NEW_VERSIONS_SQL = LOAD_WITH + _EXPIRED + f"""
UNION ALL
SELECT {', '.join('b.' + c for c in CLIENT.field_names)}, b.file_name AS lb_nom_fichier,
  CAST(b.batch_day AS TIMESTAMP) AS dt_insertion, 1 AS bl_ligne_active, 'CLIENT' AS lb_job_name
FROM {_PAIRS} WHERE {_DIFFERS}
"""

CLIENTS_SIDE_BY_SIDE_SQL = LOAD_WITH + f"""
SELECT b.file_name, b.line_no, b.id_client,
  {', '.join(f"b.{c} AS {c}_fichier, s.{c} AS {c}_table" for c in CLIENT.tracked)}
FROM {_PAIRS}
"""

MOVED_CLIENTS_SQL = LOAD_WITH + f"""
SELECT b.file_name, b.line_no, b.id_client, b.ville_client, b.cd_postal_client FROM {_PAIRS}
WHERE b.ville_client IS DISTINCT FROM s.ville_client OR b.cd_postal_client IS DISTINCT FROM s.cd_postal_client
"""

CLIENT_KEY_CONFLICTS_SQL = LOAD_WITH + """
SELECT file_name, line_no, id_client, winner_file_name, winner_line_no FROM (
  SELECT *, ROW_NUMBER() OVER w AS rn, FIRST_VALUE(file_name) OVER w AS winner_file_name,
    FIRST_VALUE(line_no) OVER w AS winner_line_no
  FROM client_o WHERE r2 IS NULL
  WINDOW w AS (PARTITION BY batch_day, id_client ORDER BY file_name DESC, line_no DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
WHERE rn > 1
"""

_B_SALES = f"(SELECT * FROM vente_rec WHERE batch_day = DATE '{LAST_DAY}' AND outcome IN ('NEW', 'SKIPPED'))"
_S_SALES = f"(SELECT * FROM vente_rows WHERE dt_insertion < TIMESTAMP '{LAST_DAY} 00:00:00')"

SALES_KEY_MATCHES_SQL = LOAD_WITH + f"""
SELECT b.file_name, b.line_no, b.id_vente, b.cd_produit, count(s.id_vente) AS n_matches, count(s.id_vente) > 0 AS matched
FROM {_B_SALES} b LEFT JOIN {_S_SALES} s ON b.id_vente = s.id_vente AND b.cd_produit = s.cd_produit
GROUP BY b.file_name, b.line_no, b.id_vente, b.cd_produit
"""

NEW_SALES_KEYS_SQL = LOAD_WITH + f"""
SELECT b.file_name, b.line_no, b.id_vente, b.cd_produit FROM {_B_SALES} b
WHERE NOT EXISTS (SELECT 1 FROM {_S_SALES} s WHERE s.id_vente = b.id_vente AND s.cd_produit = b.cd_produit)
"""

APPENDED_SALES_SQL = LOAD_WITH + "SELECT * FROM vente_rows"

ORPHAN_PRODUCTS_SQL = LOAD_WITH + (
    "SELECT file_name, line_no, cd_sous_categorie FROM produit_e WHERE r1 IS NULL AND orphan_column IS NOT NULL"
)
PRODUCTS_WITH_PARENT_SQL = LOAD_WITH + (
    "SELECT file_name, line_no, cd_produit, cd_sous_categorie FROM produit_e WHERE r1 IS NULL AND orphan_column IS NULL"
)
SALES_PARENT_CHECK_SQL = LOAD_WITH + "SELECT file_name, line_no, orphan_parent AS failed_parent FROM vente_e WHERE r1 IS NULL"
