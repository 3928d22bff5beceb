"""Loading feed batches into the ODS: clean, check, merge, log rejects, report.

``load_feeds`` loads any set of batch days of any feeds into a store. Feeds go in parent-first
order and each feed handles all of its pending days in one pass, which equals loading the days
one by one because a child on day *d* only looks at its parents' state up to *d* (see
``operators.integrity`` and ``operators.merge``). A one-day call is the daily production run; a
call over many days replays history with a fixed number of Spark jobs per feed, not per day.

Per feed the work is: read the days' records (batch-day filter pushed to the scan) → clean →
foreign keys → key conflicts (dimensions) → classify against the stored state as it stood
before the first day → write the classified batch once → from that one copy, write the rejects,
the table changes and the report counts → commit. Rows stay on the executors; the driver only
sees commit records and a handful of counts.

A batch is (feed, batch day). In ``resume`` mode, batches already committed are skipped, so
rerunning a stopped load finishes it. In ``replace`` mode the requested batches are read again
and the new output replaces theirs.

Files may arrive in any order. What a day decides depends on the days before it and on its
parents, so when files come for a day that is loaded, or was passed over, that day and all later
ones are decided again, and so are the feeds below. Their records come from the copies that the
loads before kept; only the new files are read from the source.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.operators.integrity import (
    ORPHAN_COLUMN,
    ORPHAN_PARENT,
    ORPHAN_VALUE,
    check_foreign_keys,
    mark_key_conflicts,
    parent_first_days,
)
from feedload.operators.merge import (
    OUTCOME,
    add_audit_columns,
    classify_fact,
    classify_versions,
    next_versions,
    repeated_fact_keys,
)
from feedload.operators.quality import REASON, clean_feed, typed_name, with_typed_values
from feedload.operators.rejects import reject_records
from feedload.retail import FEEDS, FEEDS_BY_NAME
from feedload.session import shuffles_removed
from feedload.sources.feeds import as_date, batch_days, read_feed_table, read_table
from feedload.sources.store import READ, OdsStore, Scratch, new_run_id
from feedload.spec import BATCH_DAY, BL_LIGNE_ACTIVE, CHANGED, EXTRA_FIELDS, FILE_NAME, LINE_NO, NEW, FeedSpec, parents_first

RESUME = "resume"
REPLACE = "replace"

# A callable that, given (spec, days), returns the records of those days of that feed. It may have a
# method files(spec, days) for their file names alone, as (batch_day, file_name).
RecordSource = Callable[[FeedSpec, list[dt.date]], DataFrame]


class LandedTables:
    """Records, and names of files, from the landed feed tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __call__(self, spec: FeedSpec, days: list[dt.date]) -> DataFrame:
        return read_feed_table(self.spark, self.folder, spec, days)

    def files(self, spec: FeedSpec, days: list[dt.date]) -> DataFrame:
        return read_table(self.spark, self.folder, spec.source_table).where(F.col(BATCH_DAY).isin(days)).select(BATCH_DAY, FILE_NAME)


def prior_active(store: OdsStore, spec: FeedSpec, before: dt.date) -> DataFrame:
    """Active rows of a dimension as they stood before batch day ``before``.

    Normally the latest snapshot. When the store already holds ``before`` or later (a batch
    loaded again), the state is rebuilt from the full history instead.
    """
    last = store.commits().last_day(spec.name, spec.target_table)
    if last is None or last < before:
        return store.read_current(spec)
    return store.read_as_of(spec, before - dt.timedelta(days=1)).where(F.col(BL_LIGNE_ACTIVE) == 1)


def _batch_to_load(
    store: OdsStore, spec: FeedSpec, source: RecordSource, wanted: list[dt.date], mode: str, parents: list[FeedSpec]
) -> tuple[list[dt.date], DataFrame | None]:
    """The days of a feed to load, and their records (None if there is nothing to do)."""
    owners = store.commits().owners(spec.name, spec.target_table)
    unread = set(wanted) if mode == REPLACE else set(wanted) - set(owners)
    late, new_files = _late_files(store, spec, source, sorted(set(wanted) - unread))
    # A day is out of date once a parent has loaded it, or an earlier day, after this feed did.
    above = [(day, run) for p in parents for day, run in store.commits().owners(p.name, p.target_table).items()]
    stale = {d for d, own in owners.items() if any(run > own and day <= d for day, run in above)}
    changed = unread | set(late) | stale
    if not changed:
        return [], None
    again = sorted(d for d in owners if d >= min(changed) and d not in unread)
    parts = [source(spec, sorted(unread))] if unread else []
    if again:
        kept = [FILE_NAME, LINE_NO, BATCH_DAY, *spec.field_names, EXTRA_FIELDS]
        parts.append(store.read_classified(spec, again).select(*kept))
    if late:
        parts.append(source(spec, late).join(new_files, [BATCH_DAY, FILE_NAME], "left_semi"))
    return sorted(unread | set(again)), reduce(DataFrame.unionByName, parts)


def _late_files(store: OdsStore, spec: FeedSpec, source: RecordSource, days: list[dt.date]) -> tuple[list[dt.date], DataFrame | None]:
    """Loaded days that have new files, and these files. Only names are read, of the given days."""
    if not days:
        return [], None
    given = source.files(spec, days) if hasattr(source, "files") else source(spec, days).select(BATCH_DAY, FILE_NAME)
    new = given.distinct().join(store.read_files(spec, days), [BATCH_DAY, FILE_NAME], "left_anti")
    return sorted(r[0] for r in new.select(BATCH_DAY).distinct().collect()), new


def classify_batch(
    store: OdsStore,
    spec: FeedSpec,
    records: DataFrame,
    days: list[dt.date],
    tokens: Iterable[str] | None = None,
    prior: DataFrame | None = None,
    catalog: Mapping[str, FeedSpec] = FEEDS_BY_NAME,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    keep_few: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every record of the batch with its one outcome: a reject reason, or NEW, CHANGED,
    UNCHANGED (dimensions) or NEW, SKIPPED (fact), against the store before ``days[0]``.

    ``keep`` may store what several later steps read, and return it as read back. Spark then makes
    it once and knows its size, so that a small one needn't have the records shuffled to it.
    ``keep_few`` does so for what is out of the ordinary: groups of equal records, keys given
    twice and values without a parent. Without it, records are shuffled for each of these checks."""
    # Typed values are made again from the text after the checks instead of going through their shuffles.
    cleaned = keep(clean_feed(records, spec, tokens, keep_few).drop(*[typed_name(f.name) for f in spec.typed_fields]))
    parents = {}
    for fk in spec.foreign_keys:
        parent = catalog[fk.parent]
        last = store.commits().last_day(parent.name, parent.target_table)
        # The daily run needs the active rows only: no key that is active now can have come later.
        rows = store.read_current(parent) if last is None or last <= days[0] else store.read_dimension(parent)
        parents[fk.parent] = parent_first_days(rows, fk.parent_column)
    checked = check_foreign_keys(cleaned, spec.foreign_keys, parents, keep_few)
    for c in (ORPHAN_COLUMN, ORPHAN_PARENT, ORPHAN_VALUE):
        if c not in checked.columns:
            checked = checked.withColumn(c, F.lit(None).cast("string"))
    if spec.is_dimension:
        checked = mark_key_conflicts(checked, spec, keep=keep_few).drop("winner_file_name", "winner_line_no")
    checked = with_typed_values(checked, spec)
    survivors = checked.where(F.col(REASON).isNull())
    if not spec.is_dimension:
        repeated = keep(repeated_fact_keys(survivors, store.read_fact(spec, before=days[0]), spec))
        return classify_fact(checked, repeated, spec).withColumn(OUTCOME, F.coalesce(REASON, OUTCOME))
    rejected = checked.where(F.col(REASON).isNotNull()).withColumn(OUTCOME, F.col(REASON))
    prior = prior if prior is not None else prior_active(store, spec, days[0])
    labelled = classify_versions(survivors, prior, spec)
    return rejected.unionByName(labelled.select(*rejected.columns))


def load_feed(
    store: OdsStore,
    spec: FeedSpec,
    records: DataFrame,
    days: list[dt.date],
    run: str,
    tokens: Iterable[str] | None = None,
    on_step: Callable[[str], None] | None = None,
    catalog: Mapping[str, FeedSpec] = FEEDS_BY_NAME,
) -> None:
    """Load the given days of one feed as part of run ``run``, and commit them. If it fails before
    that, what it has written is deleted."""
    step = on_step or (lambda name: None)
    started = time.monotonic()
    scratch = Scratch(store.spark, store.path("_scratch", f"run={run}", f"feed={spec.name}"))
    try:
        rows = _write_feed(store, scratch, spec, records, days, run, tokens, step, catalog)
    except BaseException:
        scratch.clear()
        store.discard()
        raise
    store.commit(run, spec.name, rows, time.monotonic() - started)
    step(f"{spec.name}:done")


def _write_feed(
    store: OdsStore,
    scratch: Scratch,
    spec: FeedSpec,
    records: DataFrame,
    days: list[dt.date],
    run: str,
    tokens: Iterable[str] | None,
    step: Callable[[str], None],
    catalog: Mapping[str, FeedSpec],
) -> list[tuple]:
    """Write all that ``load_feed`` commits; return the rows of the commit."""
    prior = prior_active(store, spec, days[0]) if spec.is_dimension else None
    classified = classify_batch(store, spec, records, days, tokens, prior, catalog, scratch.keep, scratch.keep_few)
    staged = store.write_classified(run, spec, classified)
    scratch.clear()
    step(f"{spec.name}:staged")

    store.write_rejects(run, spec.name, reject_records(staged, spec))
    step(f"{spec.name}:rejects")

    if spec.is_dimension:
        inserted = add_audit_columns(staged.where(F.col(OUTCOME).isin(NEW, CHANGED)), spec)
        store.write_dimension(run, spec, next_versions(prior, inserted, spec))
    else:
        new = staged.where(F.col(OUTCOME) == NEW)
        store.write_fact(run, spec, add_audit_columns(new, spec).withColumn(BATCH_DAY, F.to_date("dt_insertion")))
    step(f"{spec.name}:table")

    # The report counts come from the very rows that were written; the driver gets those per day.
    store.write_files(run, spec, staged)
    rows = [(r[BATCH_DAY], r["outcome"], r["n"], r["files"]) for r in store.day_counts(run, spec).collect()]
    rows += [(d, READ, 0, 0) for d in set(days) - {r[0] for r in rows}]
    step(f"{spec.name}:commit")
    return rows


def load_feeds(
    spark: SparkSession,
    source: RecordSource | str,
    store: OdsStore | str,
    days: Iterable[str | dt.date] | Mapping[str, Iterable[str | dt.date]] | None = None,
    feeds: Sequence[FeedSpec] = FEEDS,
    mode: str = RESUME,
    tokens: Iterable[str] | Mapping[str, Iterable[str]] | None = None,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load batch days of several feeds, parents first, and return their load report.

    ``source`` is a folder of landed feed tables or a ``RecordSource``; ``store`` a store root
    or ``OdsStore``. ``days`` defaults to every day found in the feeds' tables (a folder source
    only); given by feed name, feeds without days are only decided again if a parent changed.
    ``tokens`` are the texts taken for missing values, for all fields or by field name. The report
    has one row per batch day, feed and outcome with at least one record, of all days loaded.
    """
    if isinstance(store, str):
        store = OdsStore(spark, store)
    if mode not in (RESUME, REPLACE):
        raise ValueError(f"mode must be {RESUME!r} or {REPLACE!r}")
    if isinstance(source, str):
        days = batch_days(spark, source, feeds) if days is None else days
        source = LandedTables(spark, source)
    elif days is None:
        raise ValueError("days are required when records come from a callable source")
    days = days if isinstance(days, Mapping) else dict.fromkeys((s.name for s in feeds), list(days))
    wanted = {name: sorted({as_date(d) for d in some}) for name, some in days.items()}
    catalog = FEEDS_BY_NAME | {s.name: s for s in feeds}
    run = new_run_id()
    ordered = parents_first(feeds)
    root = store.root
    futures: dict[str, Future] = {}
    loaded: dict[str, list[dt.date]] = {}

    def load_one(spec: FeedSpec) -> None:
        # A feed starts once the parents it checks against have committed; each task reads
        # the commit records through its own store handle, after its parents finished.
        for fk in spec.foreign_keys:
            if fk.parent in futures:
                futures[fk.parent].result()
        own = OdsStore(spark, root)
        parents = [catalog[fk.parent] for fk in spec.foreign_keys]
        todo, records = _batch_to_load(own, spec, source, wanted.get(spec.name, []), mode, parents)
        loaded[spec.name] = todo
        if todo:
            load_feed(own, spec, records, todo, run, tokens, on_step, catalog)

    # Independent chains of feeds (categories -> sub-categories -> products, client types ->
    # clients) run as concurrent Spark jobs; the sales feed waits for both.
    with shuffles_removed(spark), ThreadPoolExecutor(max_workers=max(1, len(ordered))) as pool:
        for spec in ordered:
            futures[spec.name] = pool.submit(load_one, spec)
        errors = []
        for spec in ordered:
            try:
                futures[spec.name].result()
            except BaseException as e:  # every chain finishes or fails before reporting
                errors.append(e)
    if errors:
        raise errors[0]
    store = OdsStore(spark, root)
    report = store.report([s.name for s in feeds], {s.name: s.target_table for s in feeds})
    return report.where(F.col(BATCH_DAY).isin(sorted({d for some in (*wanted.values(), *loaded.values()) for d in some})))


def report_by_feed(report: DataFrame, *more: str) -> DataFrame:
    """Pivot a load report to one row per batch day, feed and ``more`` columns, with a column per outcome."""
    rejected = F.sum(F.when(~F.col("outcome").isin("NEW", "CHANGED", "UNCHANGED", "SKIPPED"), F.col("n")))
    return report.groupBy(BATCH_DAY, "feed", *more).agg(
        F.sum("n").cast("bigint").alias("records_read"),
        F.coalesce(rejected, F.lit(0)).cast("bigint").alias("rejected"),
        *[
            F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
            for o, name in (("NEW", "inserted"), ("CHANGED", "changed"), ("UNCHANGED", "unchanged"), ("SKIPPED", "skipped"))
        ],
    )
