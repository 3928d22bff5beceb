"""The merge operators one by one, on rows written by hand."""

# Every client and category in these tests is made up for the test.

from __future__ import annotations

import datetime as dt

import pytest
from feedload.operators import merge
from feedload.retail import VENTE

AT = dt.datetime(2024, 3, 4)


@pytest.fixture(scope="module")
def table(spark):
    """Stored sub-categories: S1 is active, S2 has only inactive rows, S3 has a history."""
    rows = [("S1", "ab", "c", 1), ("S2", "x", "C", 0), ("S3", "old", "C", 0), ("S3", "new", "C", 1), ("S4", "same", "C", 1), ("S5", None, "C", 1), ("S6", None, "C", 1)]
    full = [(k, lb, c, "f", AT, active, "J") for k, lb, c, active in rows]
    return spark.createDataFrame(full, "cd_sous_categorie string, lb_sous_categorie string, cd_categorie string, lb_nom_fichier string, dt_insertion timestamp_ntz, bl_ligne_active int, lb_job_name string")


def _keys(df):
    return sorted(r.cd_sous_categorie for r in df.collect())


def test_keys_of_two_columns_never_run_together(spark):
    stored = spark.createDataFrame([("ab", "c")], "id_vente string, cd_produit string")
    sales = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("AB", "c")], "id_vente string, cd_produit string")
    assert [tuple(r) for r in merge.key_match(sales, stored, VENTE.key).select("b.*").collect()] == [("ab", "c")]


def test_the_version_valid_at_a_time(spark):
    times = spark.createDataFrame([("a", 1), ("a", 2), ("a", 5), ("a", 9), ("b", 9), (None, 9)], "k string, t int")
    versions = spark.createDataFrame([("a", 2, "first"), ("a", 6, "second"), ("c", 1, "other")], "key string, since int, name string")
    found = merge.with_version_of(times, versions, {"k": "key"}, "t", "since", ["name"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted([("a", 1, None), ("a", 2, "first"), ("a", 5, "first"), ("a", 9, "second"), ("b", 9, None), (None, 9, None)], key=str)
