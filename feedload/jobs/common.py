"""Helpers shared by the jobs: stores under the shared working folder.

Many jobs ask a question about the ODS as a full replay of the landed feeds leaves it. They
share one store per state of the source folder: a job loads the feeds it asks about, and their
parents, unless an earlier job did. The store's folder name includes a digest of the landed
files' names, sizes and times and of this library's code, so changed feeds or a changed loader
never meet an older store. Jobs that change a store (purge, reload) work on a fresh one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedload.plans.load import load_feeds
from feedload.retail import FEEDS, with_parents
from feedload.session import work_dir
from feedload.sources.feeds import table_path
from feedload.sources.store import OdsStore
from feedload.spec import FeedSpec

# The last batch day of the landed feeds, used by the jobs about a single day.
LAST_DAY = dt.date(2024, 3, 13)


def _code_digest() -> str:
    h = hashlib.sha1()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


def store_root(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/feedload/stores/{name}"


def landed_state(spark: SparkSession, folder: str) -> str:
    """A digest of the landed feed files' names, sizes and times; no file content is read."""
    tables = table_path(folder, "{" + ",".join(spec.source_table for spec in FEEDS) + "}")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables)
    each = F.xxhash64("path", "length", "modificationTime")
    n, digest = files.agg(F.count("*"), F.bit_xor(each)).first()
    return f"{n}-{(digest or 0) % (1 << 64):016x}"


def full_store(spark: SparkSession, folder: str, *needed: FeedSpec) -> OdsStore:
    """A store holding every batch day of the ``needed`` feeds (default: all) and their parents."""
    store = OdsStore(spark, store_root(spark, f"full-{landed_state(spark, folder)}-{_code_digest()}"))
    commits = store.commits()
    missing = [s for s in with_parents(needed or FEEDS) if not commits.owners(s.name, s.target_table)]
    if missing:
        load_feeds(spark, folder, store, feeds=missing)
    return OdsStore(spark, store.root)


def fresh_store(spark: SparkSession, label: str) -> OdsStore:
    """An empty store in a new folder of its own."""
    return OdsStore(spark, store_root(spark, f"{label}-{uuid.uuid4().hex[:12]}"))
