"""Incremental merges must equal a full rebuild, and re-applying a change set must change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from duck_tables import duck
from refinery.plans import gold, incremental
from refinery.plans.entities import COMMENTS, POSTS
from refinery.plans.silver import CLEAN_COMMENTS_SQL, CLEAN_POSTS_SQL
from refinery.sources.workspace import new_workspace


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_clean_posts_upsert_equals_rebuild(spark, folder):
    assert_same(incremental.clean_posts_upsert(spark, folder), duck(folder), CLEAN_POSTS_SQL)


def test_clean_comments_upsert_equals_rebuild(spark, folder):
    assert_same(incremental.clean_comments_upsert(spark, folder), duck(folder), CLEAN_COMMENTS_SQL)


def test_gold_incremental_equals_rebuild(spark, folder):
    assert_same(incremental.gold_marts_incremental(spark, folder), duck(folder), gold.GOLD_MARTS_SQL)


@pytest.mark.parametrize("entity", [POSTS, COMMENTS], ids=["posts", "comments"])
def test_upsert_twice_is_idempotent(spark, sf001, entity):
    ws = new_workspace(spark, "idempotence")
    bronze = entity.bronze(spark, sf001)
    cutoff = F.lit(incremental.CUTOFF)
    state = incremental.CleanState.in_workspace(ws, entity)
    incremental.build_state(bronze.filter(F.col("ingestion_time") < cutoff), state)
    changes = bronze.filter((F.col("ingestion_time") >= cutoff) | F.col("ingestion_time").isNull())
    incremental.upsert(spark, state, changes)
    once = spark_rows(spark.read.table(state.clean))
    incremental.upsert(spark, state, changes)
    assert spark_rows(spark.read.table(state.clean)) == once
