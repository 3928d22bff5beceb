"""Plan checks: pushdown and pruning reach the scan; no Python UDF or cartesian product."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from feedload.jobs import cleaning, merging
from feedload.jobs.loading import row_changes
from feedload.operators.integrity import check_foreign_keys, parent_first_days
from feedload.operators.merge import with_version_of
from feedload.operators.quality import first_in_group
from feedload.plans.load import classify_batch
from feedload.retail import CLIENT, VENTE
from feedload.session import shuffles_removed
from feedload.sources.feeds import read_feed_table, spread
from feedload.sources.store import OdsStore, Scratch
from feedload.spec import ForeignKey


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_scan(spark, small):
    df = read_feed_table(spark, small, CLIENT, [dt.date(2024, 3, 4)]).select("id_client")
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(batch_day,2024-03-04)" in pushed or "In(batch_day" in pushed
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "id_client" in schema and "nom_client" not in schema and "extra_fields" not in schema


def test_records_are_spread_only_from_few_partitions(spark):
    """Tables of many files may yield a few partitions less than there are cores."""
    rows, cores = spark.range(100), spark.sparkContext.defaultParallelism
    assert "Exchange" not in _plan(spread(rows.coalesce(cores - 1)))
    assert spread(rows.coalesce(1)).rdd.getNumPartitions() == cores


def test_tables_are_compared_without_moving_their_values(spark):
    rows = spark.createDataFrame([("x", None), ("x", None), (None, "x"), ("y", "z")], "p string, q string")
    found = row_changes(rows, rows.where("p = 'x'").limit(1).union(spark.createDataFrame([("n", "n")], rows.schema)))
    assert tuple(found.first()) == (4, 2, 3, 1)
    node = found._jdf.queryExecution().optimizedPlan().children().apply(0)
    while node.nodeName() != "Aggregate":
        node = node.children().apply(0)
    keys = node.groupingExpressions()
    assert {keys.apply(i).dataType().simpleString() for i in range(keys.size())} == {"bigint"}


def test_load_plans_stay_in_the_jvm(spark, small, tmp_path):
    store = OdsStore(spark, str(tmp_path))
    days = [dt.date(2024, 3, d) for d in range(4, 14)]
    for spec in (CLIENT, VENTE):
        plan = _plan(classify_batch(store, spec, read_feed_table(spark, small, spec, days), days))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (spec.name, bad)


def test_a_load_checks_its_records_once(spark, small, tmp_path):
    """The landed table is read for the groups of equal records and for the records themselves."""
    days, kept = [dt.date(2024, 3, d) for d in range(4, 14)], []

    def keep(df):
        kept.append(_plan(df).count("FileScan parquet"))
        df.write.parquet(f"{tmp_path}/{len(kept)}")
        return spark.read.parquet(f"{tmp_path}/{len(kept)}")

    store = OdsStore(spark, f"{tmp_path}/store")
    out = classify_batch(store, VENTE, read_feed_table(spark, small, VENTE, days), days, keep=keep)
    assert kept[0] == 2 and "feed_sale" not in _plan(out)


@pytest.fixture()
def no_broadcast(spark):
    """Spark broadcasts nothing by itself, as with large tables."""
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in settings}
    for k in settings:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_records_stay_where_they_are_while_a_load_checks_them(spark, small, tmp_path, no_broadcast):
    """Only equal records, missing parents and repeated keys travel, even with large tables."""
    days, plans, scratch = [dt.date(2024, 3, d) for d in range(4, 14)], [], Scratch(spark, f"{tmp_path}/scratch")

    def keep(df):
        plans.append(_plan(df))
        return scratch.keep_few(df)

    records = read_feed_table(spark, small, VENTE, days)
    out = classify_batch(OdsStore(spark, f"{tmp_path}/store"), VENTE, records, days, keep=keep, keep_few=scratch.keep_few)
    for plan in (plans[0], _plan(out)):
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sale_lines_stay_where_they_are_while_their_parents_are_checked(spark, small, no_broadcast):
    plan = _plan(merging.sales_parent_check(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_stay_where_they_are_while_few_keys_have_versions(spark, tmp_path, no_broadcast):
    rows = spark.createDataFrame([("K", 2), ("K", 1), ("L", 1)], "k string, t int")
    versions = spark.createDataFrame([("K", 1, "old"), ("K", 2, "new"), ("L", 2, "late")], "key string, since int, name string")
    found = with_version_of(rows, versions, {"k": "key"}, "t", "since", ["name"], Scratch(spark, f"{tmp_path}/scratch").keep_few)
    assert "BroadcastHashJoin" in _plan(found) and "hashpartitioning" not in _plan(found)
    assert {(r.k, r.t, r.name) for r in found.collect()} == {("K", 2, "new"), ("K", 1, "old"), ("L", 1, None)}


def test_new_sales_are_found_once_for_an_append_and_its_retry(spark, small, monkeypatch):
    plans, append = [], merging.append_batches

    def seen(rows, *more):
        plans.append(_plan(rows))
        append(rows, *more)

    monkeypatch.setattr(merging, "append_batches", seen)
    merging.append_new_sales(spark, small)
    assert len(plans) == 3 and not [p for p in plans if "Join" in p]


def test_equal_sale_lines_are_found_without_moving_their_values(spark, small, no_broadcast):
    node = cleaning.sales_duplicate_groups(spark, small)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    assert not [f for f in VENTE.field_names if f in node.children().apply(0).output().mkString(",")]


def test_shuffle_files_go_with_their_job(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {disk.getAllFiles().apply(i).getName() for i in range(disk.getAllFiles().size())}
    before = files()
    with shuffles_removed(spark):
        spark.range(1000).groupBy(F.col("id") % 7).count().write.format("noop").mode("overwrite").save()
    end = time.monotonic() + 20
    while (left := [f for f in files() - before if f.startswith("shuffle_")]) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left


def test_groups_of_equal_rows_travel_without_their_values(spark):
    rows = spark.range(9).selectExpr("'f' AS file_name", "id AS line_no", "repeat(id, 9) AS long_text")
    right = first_in_group(rows, ["long_text"])._jdf.queryExecution().optimizedPlan().children().apply(0).children().apply(1)
    assert "long_text" not in right.output().mkString() and "struct(long_text" not in right.toString()


def test_hot_groups_and_hot_parents_are_split(spark):
    """A third of the rows share a key; adaptive execution splits them in every join of a load."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    key = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
    rows = spark.range(0, 60_000, 1, 8).select(
        key.alias("id_client"), F.lit("f").alias("file_name"), F.col("id").alias("line_no"),
        F.lit(dt.date(2024, 3, 4)).alias("batch_day"), F.lit(None).cast("string").alias("reason"),
    )
    parents = parent_first_days(rows.select("id_client", F.lit("2024-03-04").alias("dt_insertion")), "id_client")
    keys = (ForeignKey("id_client", "CLIENT", "id_client"),)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for joined in (first_in_group(rows, ["id_client"]), check_foreign_keys(rows, keys, {"CLIENT": parents})):
            assert len(joined.collect()) == 60_000
            assert "skew=true" in _plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
