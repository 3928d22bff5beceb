"""Record checks of one batch: reasons, their order, duplicates and key conflicts."""

# Every feed record in these tests is made up for the test: codes, names, cities and prices.

from __future__ import annotations
from feedload.operators.quality import first_in_group


def _reasons(df):
    return {(r.file_name, r.line_no): r.reason for r in df.select("file_name", "line_no", "reason").collect()}


def test_rows_with_nulls_in_other_places_are_no_copies(spark):
    rows = [("f", 1, "a", None), ("f", 2, None, "a"), ("f", 3, None, None), ("f", 4, None, "a"), ("f", 5, "", "a")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, x string, y string")
    assert sorted((r.line_no, r.kept_line_no) for r in first_in_group(df, ["x", "y"]).collect()) == [(1, 1), (2, 2), (3, 3), (4, 2), (5, 5)]
