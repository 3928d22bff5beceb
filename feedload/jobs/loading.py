"""Jobs that load the landed feeds into the ODS, or read the ODS a full load leaves.

``load_all_days`` replays every batch day into empty stores; ``load_one_day`` is the daily
production run against stores holding every earlier day; ``resume_load`` and ``reload_last_day``
show that a stopped load finishes with the same result and that loading a day twice changes
nothing. The table readers answer from the store shared by jobs over the same folder.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.missing import DEFAULT_MISSING_TOKENS
from feedload.jobs import sqltext as sq
from feedload.jobs.common import LAST_DAY, fresh_store, full_store
from feedload.operators.integrity import active_uniqueness
from feedload.operators.quality import row_hashes
from feedload.operators.rejects import REJECT_MESSAGES
from feedload.plans.load import REPLACE, RecordSource, load_feeds, report_by_feed
from feedload.plans.retry import retry_orphans
from feedload.retail import CATEGORIE, CLIENT, DIMENSIONS, FEEDS, PRODUIT, SOUS_CATEGORIE, TYPE_CLIENT, VENTE
from feedload.sources.delimited import DeliveredFiles
from feedload.sources.feeds import batch_days
from feedload.sources.store import REJECT_TABLE, OdsStore, stored_columns
from feedload.spec import BL_LIGNE_ACTIVE, DT_INSERTION


def load_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every batch day, in date order, into empty stores; return the load report
    (batch_day, feed, outcome, n)."""
    store = fresh_store(spark, "batch")
    report = load_feeds(spark, folder, store)
    return report.select("batch_day", "feed", "outcome", "n")


def load_one_day(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """The daily run: stores hold every day before ``day``; load that day's six feeds only."""
    store = fresh_store(spark, "daily")
    earlier = [d for d in batch_days(spark, folder, FEEDS) if d < day]
    load_feeds(spark, folder, store, days=earlier)
    return load_feeds(spark, folder, store, days=[day]).select("batch_day", "feed", "outcome", "n")


def _dimension(spark: SparkSession, folder: str, spec) -> DataFrame:
    return full_store(spark, folder, spec).read_dimension(spec).select(*stored_columns(spec))


def category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored category row after all days, history included."""
    return _dimension(spark, folder, CATEGORIE)


def subcategory_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored sub-category row after all days, history included."""
    return _dimension(spark, folder, SOUS_CATEGORIE)


def client_type_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored client-type row after all days, history included."""
    return _dimension(spark, folder, TYPE_CLIENT)


def client_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored client row after all days: the client dimension with full history."""
    return _dimension(spark, folder, CLIENT)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored product row after all days, history included."""
    return _dimension(spark, folder, PRODUIT)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The insert-only sales fact after all days."""
    return full_store(spark, folder).read_fact(VENTE)


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch day and feed: records read, rejected, inserted, changed, unchanged, skipped."""
    store = full_store(spark, folder)
    return report_by_feed(store.report([f.name for f in FEEDS], {f.name: f.target_table for f in FEEDS}))


class StopLoad(RuntimeError):
    """Raised by the stop hook of ``resume_load`` to interrupt a load."""


def resume_load(
    spark: SparkSession,
    folder: str,
    stops: tuple[str, ...] = ("SOUS_CATEGORIE:table", "CLIENT:staged", "PRODUIT:commit", "VENTE:rejects"),
) -> DataFrame:
    """Load every day, stopping once at each named step (after the step's write, before the next) and
    restarting with the same arguments until the load finishes; return its report."""
    store = fresh_store(spark, "resume")
    pending = set(stops)

    def stop_at(step: str) -> None:
        if step in pending:  # feeds load concurrently, so stops can come in any order
            pending.discard(step)
            raise StopLoad(step)

    while True:
        try:
            report = load_feeds(spark, folder, OdsStore(spark, store.root), on_step=stop_at)
            return report.select("batch_day", "feed", "outcome", "n")
        except StopLoad:
            continue


def stored_table_counts(store: OdsStore) -> DataFrame:
    """Rows and active rows of each of the seven stored tables."""
    parts = []
    for spec in FEEDS:
        t = store.read_table(spec)
        active = F.sum(F.col(BL_LIGNE_ACTIVE)).cast("bigint") if spec.is_dimension else F.lit(None).cast("bigint")
        parts.append(
            t.agg(F.lit(spec.target_table).alias("table_name"), F.count(F.lit(1)).alias("rows"), active.alias("active_rows"))
        )
    rej = store.read_rejects()
    parts.append(
        rej.agg(F.lit(REJECT_TABLE).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(None).cast("bigint").alias("active_rows"))
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("active_rows", F.coalesce(F.col("active_rows"), F.when(F.col("table_name").isin(
        [s.target_table for s in DIMENSIONS]), F.lit(0))))


def reload_last_day(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Load every day, then load the last day again; the table counts equal a single load."""
    store = fresh_store(spark, "rerun")
    load_feeds(spark, folder, store)
    load_feeds(spark, folder, store, days=[day], mode=REPLACE)
    return stored_table_counts(OdsStore(spark, store.root))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each of the seven stored tables after a full load, history included."""
    return stored_table_counts(full_store(spark, folder)).select("table_name", F.col("rows").alias("n_rows"))


def active_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """For each dimension: rows, keys, active rows and keys without exactly one active row."""
    store = full_store(spark, folder, *DIMENSIONS)
    out = None
    for spec in DIMENSIONS:
        part = active_uniqueness(store.read_dimension(spec), spec.target_table, spec.key)
        out = part if out is None else out.unionByName(part)
    return out


def purge_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count and delete all rows of each stored table of a fully loaded store.

    Deleting commits a purge marker per table; afterwards every table reads empty with its
    schema, and no file is removed."""
    store = fresh_store(spark, "purge")
    load_feeds(spark, folder, store)
    counts = stored_table_counts(store).select("table_name", F.col("rows").alias("n_deleted"))
    rows = counts.collect()  # seven rows, one per table
    store.create_tables([spec.target_table for spec in FEEDS] + [REJECT_TABLE])
    after = stored_table_counts(OdsStore(spark, store.root)).collect()
    if any(r["rows"] != 0 for r in after):
        raise RuntimeError("purge left rows behind")
    return spark.createDataFrame([(r["table_name"], r["n_deleted"]) for r in rows], "table_name string, n_deleted bigint")


def clients_as_of(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 3, 8)) -> DataFrame:
    """Each client as it stood at the end of ``day``, from the stored history."""
    store = full_store(spark, folder, CLIENT)
    state = store.read_as_of(CLIENT, day).where(F.col(BL_LIGNE_ACTIVE) == 1)
    return state.select(*CLIENT.field_names, DT_INSERTION)


def active_products(spark: SparkSession, folder: str) -> DataFrame:
    """Code, sale price and sub-category of the active product rows."""
    return (
        full_store(spark, folder, PRODUIT)
        .read_current(PRODUIT)
        .where(F.col(BL_LIGNE_ACTIVE) == 1)
        .select("cd_produit", "prix_vente_produit", "cd_sous_categorie")
    )


def product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Code, sale price, insertion time and active flag of every stored product row."""
    return (
        full_store(spark, folder, PRODUIT)
        .read_dimension(PRODUIT)
        .select("cd_produit", "prix_vente_produit", DT_INSERTION, BL_LIGNE_ACTIVE)
    )


def load_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds per file and in total of a full load, with the records read, and per file those of its feed.

    A feed's files are read side by side, so each gets the part of its feed's time that its records
    make up. Feeds load side by side too: their times add up to more than the total."""
    store = fresh_store(spark, "timed")
    started = time.monotonic()
    load_feeds(spark, folder, store)
    seconds = time.monotonic() - started
    feeds = store.timings().select("feed", "first_day", "last_day", "n_files", "records_read", "seconds")
    files = reduce(DataFrame.union, [store.read_files(spec).select(F.lit(spec.name).alias("feed"), "batch_day", "file_name", "n") for spec in FEEDS])
    files = files.groupBy("feed", "batch_day", "file_name").agg(F.sum("n").alias("n"))
    share = F.col("seconds") * F.col("n") / F.col("records_read")
    per_file = files.join(feeds, "feed").select("feed", "file_name", F.col("batch_day").alias("first_day"), F.col("batch_day").alias("last_day"), F.lit(1).alias("n_files"), F.col("n").alias("records_read"), share.alias("seconds"), F.col("seconds").alias("feed_seconds"))
    sums = F.min("first_day"), F.max("last_day"), F.sum("n_files"), F.sum("records_read"), F.lit(seconds), F.lit(None).cast("double")
    out = per_file.union(feeds.agg(F.lit("TOTAL"), F.lit(None).cast("string"), *sums))
    return out.withColumn("records_per_second", F.try_divide("records_read", "seconds"))


def replace_last_day(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Load every day, then the last one again in place of its first load; that day's report."""
    store = fresh_store(spark, "replace")
    load_feeds(spark, folder, store)
    return load_feeds(spark, folder, store, days=[day], mode=REPLACE).select("batch_day", "feed", "outcome", "n")


def _tables(store: OdsStore) -> dict[str, DataFrame]:
    """The seven stored tables as they are now; they stay readable after later loads."""
    return {s.target_table: store.read_table(s) for s in FEEDS} | {REJECT_TABLE: store.read_rejects().drop("lb_message_rejet")}


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, rows_removed, rows_added, comparing whole rows with their copies.
    Rows are matched by 128 bits of hash, so that their values needn't travel."""
    side = lambda rows, b, a: rows.select(*row_hashes(before.columns), F.lit(b).alias("in_before"), F.lit(a).alias("in_after"))
    each = side(before, 1, 0).union(side(after, 0, 1)).groupBy("a", "b").agg(F.sum("in_before").alias("n_before"), F.sum("in_after").alias("n_after"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    n_before, n_after = F.col("n_before"), F.col("n_after")
    gone, new = F.greatest(n_before - n_after, F.lit(0)), F.greatest(n_after - n_before, F.lit(0))
    return each.agg(total(n_before, "rows_before"), total(n_after, "rows_after"), total(gone, "rows_removed"), total(new, "rows_added"))


def load_missed_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 3, 8)) -> DataFrame:
    """Load all days but one, then that one: what it changed in each stored table."""
    store = fresh_store(spark, "missed")
    load_feeds(spark, folder, store, days=[d for d in batch_days(spark, folder, FEEDS) if d != day])
    before = _tables(OdsStore(spark, store.root))
    load_feeds(spark, folder, store, days=[day])
    after = _tables(OdsStore(spark, store.root))
    return reduce(DataFrame.union, [row_changes(before[t], after[t]).select(F.lit(t).alias("table_name"), "*") for t in before])


def load_deliveries(spark: SparkSession, deliveries: list[RecordSource], days: list[dt.date]) -> DataFrame:
    """Load each day as often as files were delivered; the report after each delivery.

    ``deliveries`` are sources that hold all files there are after the first, second, ... delivery."""
    store, reports = fresh_store(spark, "deliveries"), []
    for day in days:
        for number, source in enumerate(deliveries, 1):
            report = load_feeds(spark, source, store, days=[day]).where(F.col("batch_day") == F.lit(day))
            reports.append(report.select("batch_day", F.lit(number).alias("delivery"), "feed", "outcome", "n"))
    return reduce(DataFrame.union, reports)


def file_report(store: OdsStore) -> DataFrame:
    """Per file: records read, rejected, inserted, changed, unchanged and skipped."""
    files = reduce(DataFrame.union, [store.read_files(s).select("batch_day", F.lit(s.name).alias("feed"), "file_name", "outcome", "n") for s in FEEDS])
    return report_by_feed(files, "file_name")


def load_delivered_files(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    """Load days from the delivered files below ``root``; the counts of every file."""
    store = fresh_store(spark, "files")
    load_feeds(spark, DeliveredFiles(spark, root), store, days=days)
    return file_report(OdsStore(spark, store.root))


def load_growing_clients(spark: SparkSession, root: str, days: list[dt.date], added: str, since: dt.date) -> DataFrame:
    """Load client files that have the column ``added`` only from day ``since`` on; all stored rows.

    Until then the client table has no such column. Then it has, and rows stored before hold nulls."""
    store = fresh_store(spark, "growing")
    before = replace(CLIENT, fields=tuple(f for f in CLIENT.fields if f.name != added))
    for spec, some in ((before, [d for d in days if d < since]), (CLIENT, [d for d in days if d >= since])):
        load_feeds(spark, DeliveredFiles(spark, root), store, days=some, feeds=[TYPE_CLIENT, spec])
    return OdsStore(spark, store.root).read_dimension(CLIENT)


def retried_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day, then retry all records that had no parent; what became of each."""
    store = fresh_store(spark, "retry")
    load_feeds(spark, folder, store)
    return retry_orphans(OdsStore(spark, store.root)).select("feed", "batch_day", "file_name", "line_no", "outcome")


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the seven tables of a fully loaded store by empty ones; their declared columns."""
    store = fresh_store(spark, "create")
    load_feeds(spark, folder, store)
    run = store.create_tables([*FEEDS, REJECT_TABLE])
    counts = stored_table_counts(OdsStore(spark, store.root)).select("table_name", F.col("rows").cast("bigint").alias("n_rows"))
    return store.read_declared(run).join(counts, "table_name").select("table_name", "column_name", "data_type", "required", "n_rows")


def preview_rules(
    spark: SparkSession, folder: str, tokens: Mapping[str, Iterable[str]] = {"region_client": [t for t in DEFAULT_MISSING_TOKENS if t != "NA"]}
) -> DataFrame:
    """How many records of each feed would fare differently with other missing-value ``tokens`` per
    field; by default, with NA as a real region. Both rule sets load into stores of their own."""
    old = full_store(spark, folder)
    new = fresh_store(spark, "preview")
    load_feeds(spark, folder, new, tokens=tokens)
    new, parts = OdsStore(spark, new.root), []
    for spec in FEEDS:
        is_, will = [store.read_classified(spec).select("file_name", "line_no", F.col("outcome").alias(name)) for store, name in ((old, "old_outcome"), (new, "new_outcome"))]
        parts.append(is_.join(will, ["file_name", "line_no"]).groupBy(F.lit(spec.name).alias("feed"), "old_outcome", "new_outcome").agg(F.count("*").alias("n")))
    return reduce(DataFrame.union, parts)


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements of what each job returns, over the landed tables as views of their names.
# LOAD_WITH states the whole replay of every batch day as CTEs (see jobs.sqltext).

LOAD_WITH = sq.load_with(FEEDS, REJECT_MESSAGES)

ALL_DAYS_REPORT_SQL = LOAD_WITH + "SELECT batch_day, feed, outcome, n FROM report"
ONE_DAY_REPORT_SQL = LOAD_WITH + f"SELECT batch_day, feed, outcome, n FROM report WHERE batch_day = DATE '{LAST_DAY}'"
CATEGORY_HISTORY_SQL = LOAD_WITH + "SELECT * FROM categorie_rows"
SUBCATEGORY_HISTORY_SQL = LOAD_WITH + "SELECT * FROM sous_categorie_rows"
CLIENT_TYPE_HISTORY_SQL = LOAD_WITH + "SELECT * FROM type_client_rows"
CLIENT_HISTORY_SQL = LOAD_WITH + "SELECT * FROM client_rows"
PRODUCT_HISTORY_SQL = LOAD_WITH + "SELECT * FROM produit_rows"
SALES_FACT_SQL = LOAD_WITH + "SELECT * FROM vente_rows"

LOAD_REPORT_SQL = LOAD_WITH + """
SELECT batch_day, feed, sum(n) AS records_read,
  coalesce(sum(n) FILTER (WHERE outcome NOT IN ('NEW', 'CHANGED', 'UNCHANGED', 'SKIPPED')), 0) AS rejected,
  coalesce(sum(n) FILTER (WHERE outcome = 'NEW'), 0) AS inserted,
  coalesce(sum(n) FILTER (WHERE outcome = 'CHANGED'), 0) AS changed,
  coalesce(sum(n) FILTER (WHERE outcome = 'UNCHANGED'), 0) AS unchanged,
  coalesce(sum(n) FILTER (WHERE outcome = 'SKIPPED'), 0) AS skipped
FROM report GROUP BY batch_day, feed
"""

_TABLE_ROWS = [(s.target_table, f"{s.name.lower()}_rows", s.is_dimension) for s in FEEDS]

STORED_TABLE_COUNTS_SQL = LOAD_WITH + "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, count(*) AS rows, "
        + ("CAST(coalesce(sum(bl_ligne_active), 0) AS BIGINT)" if dim else "CAST(NULL AS BIGINT)")
        + f" AS active_rows FROM {cte}"
        for t, cte, dim in _TABLE_ROWS
    ]
    + ["SELECT 'ods_rejet' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS active_rows FROM rejects"]
)

TABLE_COUNTS_SQL = LOAD_WITH + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {cte}" for t, cte, _ in _TABLE_ROWS]
    + ["SELECT 'ods_rejet' AS table_name, count(*) AS n_rows FROM rejects"]
)

PURGED_COUNTS_SQL = LOAD_WITH + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*) AS n_deleted FROM {cte}" for t, cte, _ in _TABLE_ROWS]
    + ["SELECT 'ods_rejet' AS table_name, count(*) AS n_deleted FROM rejects"]
)

ACTIVE_KEY_CHECK_SQL = LOAD_WITH + "\nUNION ALL\n".join(
    f"""SELECT '{s.target_table}' AS table_name, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_keys,
  CAST(sum(a) AS BIGINT) AS n_active, count(*) FILTER (WHERE a <> 1) AS n_bad
FROM (SELECT {', '.join(s.key)}, count(*) AS n, sum(bl_ligne_active) AS a FROM {s.name.lower()}_rows GROUP BY {', '.join(s.key)})"""
    for s in DIMENSIONS
)

CLIENTS_AS_OF_SQL = LOAD_WITH + f"""
SELECT {', '.join(CLIENT.field_names)}, dt_insertion FROM (
  SELECT *, max(dt_insertion) OVER (PARTITION BY id_client) AS latest
  FROM client_rows WHERE dt_insertion <= TIMESTAMP '2024-03-08 00:00:00')
WHERE dt_insertion = latest
"""

ACTIVE_PRODUCTS_SQL = LOAD_WITH + (
    "SELECT cd_produit, prix_vente_produit, cd_sous_categorie FROM produit_rows WHERE bl_ligne_active = 1"
)
PRODUCT_ROWS_SQL = LOAD_WITH + "SELECT cd_produit, prix_vente_produit, dt_insertion, bl_ligne_active FROM produit_rows"
