"""The operational data store (ODS): seven Parquet tables with atomic, repeatable batch loads.

Parquet files cannot be updated in place, and a load can stop anywhere, so every load *run*
writes only into folders of its own and then publishes a small commit record. Readers see a
run's output only once it is committed, so a stopped run leaves nothing visible and a retry
simply writes a new run.

Layout under the store root::

    <table>/run=<id>/kind=current/expired_on=<null>/    active rows of a dimension after the run
    <table>/run=<id>/kind=expired/expired_on=<day>/     rows the run deactivated on that day
    ods_vente/run=<id>/batch_day=<day>/                 fact rows inserted by the batch of that day
    ods_rejet/run=<id>/feed=<FEED>/batch_day=<day>/     rejected records of that batch
    _recovered/run=<id>/feed=<FEED>/                    rejected records stored by a later retry
    _declared/run=<id>/                                 columns of tables created empty
    _scratch/run=<id>/feed=<FEED>/                      steps of a load, deleted once it is staged
    _staging/run=<id>/feed=<FEED>/                      every record with its outcome
    _files/run=<id>/feed=<FEED>/                        per file and outcome, the record count
    _commits/run=<id>/feed=<FEED>/                      per batch day and outcome, the record count

Every stored row belongs to one batch, a (feed, batch day). The visible rows of a batch are
those of the latest committed run that processed it, so loading a batch again replaces its
output instead of adding to it. A dimension's active rows come from the latest committed run
of its feed. The commit records double as the load report. Purging a table commits a marker
after which the table's earlier runs are no longer read; no committed file is ever deleted. A
load that fails deletes what it wrote since its last commit; one that is killed leaves it unread.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.operators.quality import typed_name, with_typed_values
from feedload.spec import (
    BL_LIGNE_ACTIVE,
    DT_INSERTION,
    LB_JOB_NAME,
    LB_NOM_FICHIER,
    FeedSpec,
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("lb_chemin_fichier", T.StringType(), False),
        T.StructField("lb_nom_fichier", T.StringType(), False),
        T.StructField("num_ligne_rejet", T.LongType(), False),
        T.StructField("lb_ligne_rejet", T.StringType(), False),
        T.StructField("lb_message_rejet", T.StringType(), False),
        T.StructField("lb_nom_flux", T.StringType(), False),
        T.StructField("dt_rejet", T.TimestampNTZType(), False),
        T.StructField("lb_job_name", T.StringType(), False),
        T.StructField("cd_motif_rejet", T.StringType(), False),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECT_SCHEMA.fields]

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_day", T.DateType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_files", T.LongType()),
        T.StructField("elapsed_s", T.DoubleType()),
        T.StructField("run", T.StringType()),
        T.StructField("feed", T.StringType()),
    ]
)

FILE_SCHEMA = T.StructType(
    [
        T.StructField("batch_day", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

# Outcome written once per covered batch day, counting the records read; it marks the batch
# as processed by the run even when every record was rejected.
READ = "READ"
PURGED = "PURGED"
RECOVERED = "RECOVERED"
REJECT_TABLE = "ods_rejet"

# Rows that a join may send to every executor: some 150 MB of memory at most.
FEW = 1_000_000

# How stored tables are written. Records are mostly codes and numbers as text, which zstd packs well.
PACKED = {"compression": "zstd"}


def stored_schema(spec: FeedSpec) -> T.StructType:
    """Schema of a stored table: typed business fields, then the audit columns."""
    fields = [T.StructField(f.name, f.data_type) for f in spec.fields]
    fields += [
        T.StructField(LB_NOM_FICHIER, T.StringType()),
        T.StructField(DT_INSERTION, T.TimestampNTZType()),
    ]
    if spec.is_dimension:
        fields.append(T.StructField(BL_LIGNE_ACTIVE, T.IntegerType()))
    fields.append(T.StructField(LB_JOB_NAME, T.StringType()))
    return T.StructType(fields)


def declared_columns(spec: FeedSpec) -> list[T.StructField]:
    """Columns of a stored table; only optional fields may be null."""
    optional = {f.name for f in spec.fields if not f.required}
    return [T.StructField(f.name, f.dataType, f.name in optional) for f in stored_schema(spec).fields]


def stored_columns(spec: FeedSpec) -> list[str]:
    return [f.name for f in stored_schema(spec).fields]


def new_run_id() -> str:
    """A run id that sorts in start order: nanosecond clock, then a random suffix."""
    return f"r{time.time_ns():020d}x{uuid.uuid4().hex[:8]}"


@dataclass
class Commits:
    """The committed batches of a store, as read from its commit records."""

    rows: list[tuple]

    def purge_run(self, table: str) -> str | None:
        runs = [r[5] for r in self.rows if r[6] == table and r[1] == PURGED]
        return max(runs) if runs else None

    def _live(self, feed: str, table: str) -> list[tuple]:
        floor = self.purge_run(table)
        return [r for r in self.rows if r[6] == feed and r[1] != PURGED and (floor is None or r[5] > floor)]

    def owners(self, feed: str, table: str) -> dict[dt.date, str]:
        """For each processed batch day of ``feed``, the run whose output is visible."""
        owner: dict[dt.date, str] = {}
        for r in self._live(feed, table):
            if r[1] == READ:
                owner[r[0]] = max(owner.get(r[0], r[5]), r[5])
        return owner

    def latest_run(self, feed: str, table: str) -> str | None:
        runs = [r[5] for r in self._live(feed, table) if r[1] == READ]
        return max(runs) if runs else None

    def recovered(self, feed: str, table: str, after: str | None = None) -> set[tuple[str, dt.date]]:
        """(run, batch day) of retries that still hold: the day wasn't loaded again since."""
        owners = self.owners(feed, table)
        kept = {(r[5], r[0]) for r in self._live(feed, table) if r[1] == RECOVERED}
        return {(run, day) for run, day in kept if run > max(owners.get(day, ""), after or "")}

    def last_day(self, feed: str, table: str) -> dt.date | None:
        days = list(self.owners(feed, table))
        return max(days) if days else None

    def report_rows(self, feeds: list[str], tables: dict[str, str]) -> list[tuple]:
        """(batch_day, feed, outcome, n) of the visible run of every processed batch."""
        out = []
        for feed in feeds:
            owner = self.owners(feed, tables[feed])
            for r in self._live(feed, tables[feed]):
                if r[1] not in (READ, PURGED, RECOVERED) and owner.get(r[0]) == r[5]:
                    out.append((r[0], feed, r[1], r[2]))
        return out


def _delete(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


class Scratch:
    """Tables that a load writes below ``path``, a folder of its run alone, and reads until it is staged."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._made: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written once and read back."""
        path = f"{self.path}/{len(self._made)}"
        self._made.append(path)
        df.write.options(**PACKED).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_few(self, df: DataFrame) -> DataFrame:
        """Like ``keep``, for what is small as a rule. Up to ``FEW`` rows go to every executor in a
        join, so that the large side stays where it is; more are joined as Spark sees fit."""
        kept = self.keep(df)
        return F.broadcast(kept) if kept.count() <= FEW else kept

    def clear(self) -> None:
        """Delete the tables that ``keep`` of this object wrote."""
        _delete(self.spark, self._made)
        self._made = []


class OdsStore:
    """Reads and writes the ODS tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: Commits | None = None
        self._uncommitted: list[str] = []

    # ------------------------------------------------------------------ paths and commits
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def commits(self, refresh: bool = False) -> Commits:
        """The commit records; a few rows per batch, read once and cached until the next commit."""
        if self._commits is None or refresh:
            try:
                df = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path("_commits"))
                rows = [tuple(r) for r in df.collect()]
            except AnalysisException as e:
                if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                    raise
                rows = []
            self._commits = Commits(rows)
        return self._commits

    def _new(self, *parts: str) -> str:
        """Path of an output of a run, which ``discard`` deletes unless the run is committed."""
        self._uncommitted.append(self.path(*parts))
        return self._uncommitted[-1]

    def discard(self) -> None:
        """Delete what was written through this object since its last commit; no reader has seen it."""
        _delete(self.spark, self._uncommitted)
        self._uncommitted = []

    def commit(self, run: str, feed: str, rows: list[tuple], elapsed_s: float) -> None:
        """Publish a run's batches of one feed. ``rows`` are (batch_day, outcome, n, n_files),
        including one ``READ`` row per processed day. One small file, written last."""
        self._uncommitted = []
        data = [(d, o, int(n), None if f is None else int(f), float(elapsed_s)) for d, o, n, f in rows]
        frame = self.spark.createDataFrame(
            data, "batch_day date, outcome string, n bigint, n_files bigint, elapsed_s double"
        )
        frame.coalesce(1).write.mode("overwrite").parquet(self.path("_commits", f"run={run}", f"feed={feed}"))
        self._commits = None

    def commit_purge(self, run: str, table: str) -> None:
        marker = self.spark.createDataFrame(
            [(None, PURGED, 0, None, 0.0)], "batch_day date, outcome string, n bigint, n_files bigint, elapsed_s double"
        )
        marker.coalesce(1).write.mode("overwrite").parquet(self.path("_commits", f"run={run}", f"feed={table}"))
        self._commits = None

    def create_tables(self, tables) -> str:
        """Create the given tables empty, replacing any content they have: one commit that
        every reader honours. Tables given by feed also have their columns declared. Returns the
        run id of the commit."""
        run = new_run_id()
        specs = [t for t in tables if isinstance(t, FeedSpec)]
        declared = {s.target_table: declared_columns(s) for s in specs} | ({REJECT_TABLE: REJECT_SCHEMA.fields} if REJECT_TABLE in tables else {})
        rows = [(table, i, f.name, f.dataType.simpleString(), not f.nullable) for table, fields in declared.items() for i, f in enumerate(fields)]
        if rows:
            frame = self.spark.createDataFrame(rows, "table_name string, place int, column_name string, data_type string, required boolean")
            frame.coalesce(1).write.mode("overwrite").parquet(self.path("_declared", f"run={run}"))
        for table in tables:
            self.commit_purge(run, table.target_table if isinstance(table, FeedSpec) else table)
        return run

    def read_declared(self, run: str) -> DataFrame:
        """(table_name, place, column_name, data_type, required) as ``create_tables`` declared them."""
        return self.spark.read.parquet(self.path("_declared", f"run={run}"))

    # ------------------------------------------------------------------ dimensions
    def _empty(self, schema: T.StructType) -> DataFrame:
        # The filter tells Spark that there are no rows, so that it leaves out joins with them.
        return self.spark.createDataFrame([], schema).where(F.lit(False))

    def _dimension_rows(self, spec: FeedSpec, runs: list[str]) -> DataFrame:
        base = self.path(spec.target_table)
        full = T.StructType(
            stored_schema(spec).fields
            + [
                T.StructField("run", T.StringType()),
                T.StructField("kind", T.StringType()),
                T.StructField("expired_on", T.DateType()),
            ]
        )
        return self.spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/run={r}" for r in runs])

    def read_current(self, spec: FeedSpec) -> DataFrame:
        """Active rows of a dimension: the snapshot of the latest committed run of its feed."""
        run = self.commits().latest_run(spec.name, spec.target_table)
        schema = stored_schema(spec)
        if run is None:
            return self._empty(schema)
        rows = self._dimension_rows(spec, [run]).where(F.col("kind") == "current").select(*schema.names)
        # Later loads start from these rows, so they hold what retries before them recovered.
        return self._with_recovered(rows, spec, self.commits().recovered(spec.name, spec.target_table, after=run))

    def read_expired(self, spec: FeedSpec, with_day: bool = False) -> DataFrame:
        """Inactive rows of a dimension, each from the run that owns the day it was deactivated
        (``expired_on``, returned ``with_day``)."""
        owners = self.commits().owners(spec.name, spec.target_table)
        schema = T.StructType(stored_schema(spec).fields + [T.StructField("expired_on", T.DateType())] * with_day)
        if not owners:
            return self._empty(schema)
        df = self._dimension_rows(spec, sorted(set(owners.values())))
        owned = [f"{r}|{d.isoformat()}" for d, r in owners.items()]
        df = df.where((F.col("kind") == "expired") & F.concat_ws("|", F.col("run"), F.col("expired_on").cast("string")).isin(owned))
        return df.select(*[f.name for f in schema.fields])

    def read_dimension(self, spec: FeedSpec) -> DataFrame:
        """Every stored row of a dimension, history included."""
        return self.read_current(spec).unionByName(self.read_expired(spec))

    def write_dimension(self, run: str, spec: FeedSpec, versions: DataFrame) -> None:
        """Write a run's dimension rows in one job: ``kind`` is ``current`` for the active
        snapshot and ``expired`` for rows the run deactivated on day ``expired_on``.

        Rows are written by the tasks that hold them, never regrouped by partition value: one
        partition (the whole active snapshot, or a whole batch day) may be far too large for
        a single task."""
        (
            versions.select(*stored_columns(spec), "kind", "expired_on")
            .write.mode("overwrite")
            .options(**PACKED)
            .partitionBy("kind", "expired_on")
            .parquet(self._new(spec.target_table, f"run={run}"))
        )

    # ------------------------------------------------------------------ fact
    def read_fact(self, spec: FeedSpec, before: dt.date | None = None, with_day: bool = False) -> DataFrame:
        """Visible fact rows, optionally only those of batches before ``before``."""
        owners = self.commits().owners(spec.name, spec.target_table)
        if before is not None:
            owners = {d: r for d, r in owners.items() if d < before}
        schema = stored_schema(spec)
        full = T.StructType(
            schema.fields + [T.StructField("run", T.StringType()), T.StructField("batch_day", T.DateType())]
        )
        if not owners:
            df = self._empty(full)
        else:
            base = self.path(spec.target_table)
            df = (
                self.spark.read.schema(full)
                .option("basePath", base)
                .parquet(*[f"{base}/run={r}" for r in sorted(set(owners.values()))])
            )
            owned = [f"{r}|{d.isoformat()}" for d, r in owners.items()]
            df = df.where(F.concat_ws("|", F.col("run"), F.col("batch_day").cast("string")).isin(owned))
        cols = [f.name for f in schema.fields] + (["batch_day"] if with_day else [])
        kept = self.commits().recovered(spec.name, spec.target_table)
        return self._with_recovered(df.select(*cols), spec, {(r, d) for r, d in kept if before is None or d < before})

    # ------------------------------------------------------------------ retried records
    def read_recovered(self, spec: FeedSpec, kept: set[tuple[str, dt.date]]) -> DataFrame | None:
        """Stored rows of the given retries, with the file_name, line_no and batch_day of their records."""
        if not kept:
            return None
        place = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("batch_day", T.DateType())]
        schema = T.StructType([*stored_schema(spec).fields, *place, T.StructField("run", T.StringType()), T.StructField("feed", T.StringType())])
        base = self.path("_recovered")
        df = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/run={r}/feed={spec.name}" for r in sorted({r for r, _ in kept})])
        return df.where(F.concat_ws("|", "run", F.col("batch_day").cast("string")).isin([f"{r}|{d.isoformat()}" for r, d in kept])).drop("run", "feed")

    def _with_recovered(self, rows: DataFrame, spec: FeedSpec, kept: set[tuple[str, dt.date]]) -> DataFrame:
        more = self.read_recovered(spec, kept)
        return rows if more is None else rows.unionByName(more.select(*rows.columns))

    def write_recovered(self, run: str, spec: FeedSpec, rows: DataFrame) -> None:
        """Store records that a retry recovered: they join their table and leave the reject log."""
        path = self.path("_recovered", f"run={run}", f"feed={spec.name}")
        rows.write.mode("overwrite").options(**PACKED).parquet(path)
        days = self.spark.read.schema(rows.schema).parquet(path).groupBy("batch_day").count().collect()
        self.commit(run, spec.name, [(r["batch_day"], RECOVERED, r["count"], None) for r in days], 0.0)

    def write_fact(self, run: str, spec: FeedSpec, rows: DataFrame) -> None:
        """Write a run's inserted fact rows, one folder per batch day."""
        (
            rows.select(*stored_columns(spec), "batch_day")
            .write.mode("overwrite")
            .options(**PACKED)
            .partitionBy("batch_day")
            .parquet(self._new(spec.target_table, f"run={run}"))
        )

    # ------------------------------------------------------------------ generic table access
    def read_table(self, spec: FeedSpec) -> DataFrame:
        return self.read_dimension(spec) if spec.is_dimension else self.read_fact(spec)

    # ------------------------------------------------------------------ reject log
    def read_rejects(self, feeds: list[str] | None = None, with_day: bool = False) -> DataFrame:
        """The reject log: for each batch, the rejects of the run that owns it."""
        c = self.commits()
        floor = c.purge_run(REJECT_TABLE)
        owned: list[str] = []
        runs: set[str] = set()
        names = feeds if feeds is not None else sorted({r[6] for r in c.rows if r[1] == READ})
        for feed in names:
            for d, r in c.owners(feed, "__none__").items():
                if floor is None or r > floor:
                    owned.append(f"{r}|{feed}|{d.isoformat()}")
                    runs.add(r)
        full = T.StructType(
            REJECT_SCHEMA.fields
            + [
                T.StructField("run", T.StringType()),
                T.StructField("feed", T.StringType()),
                T.StructField("batch_day", T.DateType()),
            ]
        )
        if not owned:
            df = self._empty(full)
        else:
            base = self.path(REJECT_TABLE)
            df = self.spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/run={r}" for r in sorted(runs)])
            key = F.concat_ws("|", F.col("run"), F.col("feed"), F.col("batch_day").cast("string"))
            df = df.where(key.isin(owned))
        kept = {f"{run}|{feed}|{day.isoformat()}" for feed in names for run, day in c.recovered(feed, "__none__")}
        if kept:
            base = self.path("_recovered")
            place = "file_name string, line_no long, batch_day date, run string, feed string"
            gone = self.spark.read.schema(place).option("basePath", base).parquet(*[f"{base}/run={r}" for r in sorted({k.partition('|')[0] for k in kept})])
            gone = gone.where(F.concat_ws("|", "run", "feed", F.col("batch_day").cast("string")).isin(sorted(kept)))
            gone = gone.select(F.col("feed").alias("lb_nom_flux"), F.col("file_name").alias("lb_nom_fichier"), F.col("line_no").alias("num_ligne_rejet"))
            df = df.join(gone, gone.columns, "left_anti")
        cols = [f.name for f in REJECT_SCHEMA.fields] + (["batch_day"] if with_day else [])
        return df.select(*cols)

    def write_rejects(self, run: str, feed: str, rejects: DataFrame) -> None:
        """Write a run's rejects of one feed, one folder per batch day."""
        (
            rejects.select(*REJECT_COLUMNS, "batch_day")
            .write.mode("overwrite")
            .options(**PACKED)
            .partitionBy("batch_day")
            .parquet(self._new(REJECT_TABLE, f"run={run}", f"feed={feed}"))
        )

    # ------------------------------------------------------------------ classified batches
    def write_classified(self, run: str, spec: FeedSpec, classified: DataFrame) -> DataFrame:
        """Write every record of a run with its outcome, and return them as read back. Typed values
        aren't stored beside the text that they come from; reading makes them again."""
        path = self._new("_staging", f"run={run}", f"feed={spec.name}")
        text = classified.drop(*[typed_name(f.name) for f in spec.typed_fields])
        text.write.mode("overwrite").options(**PACKED).parquet(path)
        return with_typed_values(self.spark.read.schema(text.schema).parquet(path), spec)

    def read_classified(self, spec: FeedSpec, days: list[dt.date] | None = None) -> DataFrame:
        """Every record of the visible batches of a feed with its outcome, as the load wrote it
        once before deriving the rejects, the table changes and the report from it."""
        owners = self.commits().owners(spec.name, spec.target_table)
        if days is not None:
            owners = {d: r for d, r in owners.items() if d in set(days)}
        if not owners:
            raise ValueError(f"no committed batch of {spec.name} for the requested days")
        base = self.path("_staging")
        paths = [f"{base}/run={r}/feed={spec.name}" for r in sorted(set(owners.values()))]
        df = self.spark.read.option("basePath", base).parquet(*paths)
        owned = [f"{r}|{d.isoformat()}" for d, r in owners.items()]
        df = df.where(F.concat_ws("|", F.col("run").cast("string"), F.col("batch_day").cast("string")).isin(owned))
        return with_typed_values(df.drop("run", "feed"), spec)

    def write_files(self, run: str, spec: FeedSpec, classified: DataFrame) -> None:
        """Count a run's records per file and outcome."""
        counts = classified.groupBy("batch_day", "file_name", "outcome").agg(F.count("*").alias("n"))
        counts.write.mode("overwrite").parquet(self._new("_files", f"run={run}", f"feed={spec.name}"))

    def day_counts(self, run: str, spec: FeedSpec) -> DataFrame:
        """(batch_day, outcome, n, files) of a run, with one READ row per day over all outcomes."""
        counts = self.spark.read.schema(FILE_SCHEMA).parquet(self.path("_files", f"run={run}", f"feed={spec.name}"))
        read = counts.groupBy("batch_day", F.lit(READ).alias("outcome")).agg(F.sum("n").alias("n"), F.count_distinct("file_name").alias("files"))
        return read.union(counts.groupBy("batch_day", "outcome").agg(F.sum("n"), F.count("*")))

    def read_files(self, spec: FeedSpec, days: list[dt.date] | None = None) -> DataFrame:
        """(batch_day, file_name, outcome, n) of the visible batches of a feed: what each file brought."""
        owners = self.commits().owners(spec.name, spec.target_table)
        owned = [f"{r}|{d.isoformat()}" for d, r in owners.items() if days is None or d in days]
        if not owned:
            return self._empty(FILE_SCHEMA)
        runs = sorted({o.partition("|")[0] for o in owned})
        base = self.path("_files")
        schema = T.StructType([*FILE_SCHEMA.fields, T.StructField("run", T.StringType()), T.StructField("feed", T.StringType())])
        df = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/run={r}/feed={spec.name}" for r in runs])
        return df.where(F.concat_ws("|", "run", F.col("batch_day").cast("string")).isin(owned)).select(*FILE_SCHEMA.names)

    def read_as_of(self, spec: FeedSpec, day: dt.date) -> DataFrame:
        """A dimension as it stood at the end of ``day``: rows inserted by then, with the
        active flag on the latest version of each key. That is the one not deactivated by then, which
        each row tells by itself, so rows needn't meet the others of their key."""
        current = self.read_current(spec).withColumn("expired_on", F.lit(None).cast("date"))
        rows = current.unionByName(self.read_expired(spec, with_day=True))
        rows = rows.where(F.col(DT_INSERTION) <= F.lit(day).cast("date").cast("timestamp_ntz"))
        active = F.col("expired_on").isNull() | (F.col("expired_on") > F.lit(day).cast("date"))
        return rows.withColumn(BL_LIGNE_ACTIVE, active.cast("int")).select(*stored_columns(spec))

    # ------------------------------------------------------------------ report
    def report(self, feeds: list[str], tables: dict[str, str]) -> DataFrame:
        """The load report: (batch_day, feed, outcome, n) of every visible batch."""
        rows = self.commits().report_rows(feeds, tables)
        return self.spark.createDataFrame(rows, "batch_day date, feed string, outcome string, n bigint")

    def timings(self) -> DataFrame:
        """Per run and feed: days covered, files, records read and seconds taken."""
        rows = defaultdict(lambda: [None, None, 0, 0, 0.0])
        for r in self.commits().rows:
            if r[1] != READ:
                continue
            k = (r[5], r[6])
            v = rows[k]
            v[0] = r[0] if v[0] is None else min(v[0], r[0])
            v[1] = r[0] if v[1] is None else max(v[1], r[0])
            v[2] += r[3] or 0
            v[3] += r[2]
            v[4] = r[4]
        data = [(k[0], k[1], v[0], v[1], v[2], v[3], v[4]) for k, v in sorted(rows.items())]
        return self.spark.createDataFrame(
            data,
            "run string, feed string, first_day date, last_day date, n_files bigint, records_read bigint, seconds double",
        )
