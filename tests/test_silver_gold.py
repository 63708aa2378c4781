"""Silver split and gold marts against their expected-result SQL on the landed tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from duck_tables import duck
from refinery.plans import gold, silver


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_silver_split_posts(spark, folder):
    assert_same(silver.silver_split_posts(spark, folder), duck(folder), silver.SILVER_SPLIT_POSTS_SQL)


def test_silver_split_comments(spark, folder):
    assert_same(silver.silver_split_comments(spark, folder), duck(folder), silver.SILVER_SPLIT_COMMENTS_SQL)


@pytest.mark.parametrize("name", ["user_activity", "comments_per_post", "user_engagement",
                                  "comment_post_join"])
def test_read_only_marts(spark, folder, name):
    sql = getattr(gold, name.upper() + "_SQL")
    assert_same(getattr(gold, name)(spark, folder), duck(folder), sql)


def test_gold_marts_written(spark, folder):
    assert_same(gold.gold_marts(spark, folder), duck(folder), gold.GOLD_MARTS_SQL)


def test_lookup_join_spreads_a_hot_key(spark):
    """A key holding most child rows still joins every row exactly once."""
    from pyspark.sql import functions as F

    from refinery.operators.joins import lookup_join

    child = spark.range(20000).select(F.col("id").alias("cid"),
                                      F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 50)
                                      .alias("pid"))
    parent = spark.range(50).select(F.col("id").alias("pk"), (F.col("id") * 100).alias("v"))
    joined = lookup_join(child, parent, "pid", "pk")
    assert joined.count() == child.join(parent, child["pid"] == parent["pk"]).count()
    assert joined.groupBy("cid").count().filter("count > 1").count() == 0
    assert joined.filter(F.col("v") != F.col("pid") * 100).count() == 0
