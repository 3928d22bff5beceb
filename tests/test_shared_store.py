"""The store shared by jobs holds what they need and follows changes of the landed feeds."""

from __future__ import annotations

import shutil

from feedload.jobs import loading


def test_answers_follow_changed_feeds_and_need_only_their_own(spark, small, tmp_path):
    """The folder holds the category feed only, and that file is replaced between two calls."""
    landed = tmp_path / "feed_category.parquet"
    shutil.copyfile(f"{small}/feed_category.parquet", landed)
    first = {r.cd_categorie for r in loading.category_history(spark, str(tmp_path)).collect()}
    gone = min(first)
    feed = spark.read.parquet(f"{small}/feed_category.parquet")
    feed.where(feed.cd_categorie != gone).toPandas().to_parquet(landed)
    second = {r.cd_categorie for r in loading.category_history(spark, str(tmp_path)).collect()}
    assert second == first - {gone}
