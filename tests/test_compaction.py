"""Compaction keeps every row and leaves tables that later updates can use. Rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from duck_tables import duck
from refinery.operators import merge
from refinery.plans import compaction, gold, incremental, silver
from refinery.plans.entities import POSTS
from refinery.sources.workspace import new_workspace


def count(spark, table):
    return compaction.files(spark, table).count()


def test_clean_table_compaction(spark, sf001):
    got = {r["table_name"]: r for r in compaction.clean_table_compaction(spark, sf001).collect()}
    con = duck(sf001)
    for name, sql in [("posts_clean", silver.CLEAN_POSTS_SQL), ("comments_clean", silver.CLEAN_COMMENTS_SQL), ("user_activity", gold.USER_ACTIVITY_SQL),
                      ("comments_per_post", gold.COMMENTS_PER_POST_SQL), ("user_engagement", gold.USER_ENGAGEMENT_SQL)]:
        r = got.pop(name)
        assert r["rows_before"] == r["rows_after"] == con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        assert 0 < r["files_after"] <= r["files_before"]
    assert not got


def scattered(spark, label):
    """A clean table whose buckets hold several small files each."""
    ws = new_workspace(spark, label)
    state, bronze = incremental.CleanState.in_workspace(ws, POSTS), spark.createDataFrame(
        [(k, k % 7, " Title ", None if k % 5 else "b", random.Random(k).randbytes(300).hex(), None, None) for k in range(400)],
        "id long, userId long, title string, body string, tag string, ingestion_time timestamp, ingestion_date date")
    incremental.build_state(bronze.fillna("text", ["body"]), state)
    rows = spark.read.table(state.clean)
    rows.withColumn("tag", F.reverse("tag")).repartition(5).checkpoint().write.insertInto(state.clean)
    return state, bronze


def test_small_files_are_merged_once(spark):
    state, bronze = scattered(spark, "scattered")
    before, files = spark_rows(spark.read.table(state.clean)), count(spark, state.clean)
    # Rows this few would otherwise be written by one task, and so to one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    compaction.compact(spark, state.clean, 25_000)  # several files for each bucket
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    some = count(spark, state.clean)
    compaction.compact(spark, state.clean)
    assert count(spark, state.clean) == merge.LEAST_BUCKETS < some < files
    assert spark_rows(spark.read.table(state.clean)) == before
    compaction.compact(spark, state.clean)
    assert count(spark, state.clean) == merge.LEAST_BUCKETS
    incremental.upsert(spark, state, bronze.limit(1).withColumn("id", F.lit(1000).cast("long")).fillna("text", ["body"]))
    assert spark.read.table(state.clean).filter("id = 1000").count() == 1


def test_changed_rows_never_take_the_place_of_the_old_ones(spark):
    state, _ = scattered(spark, "changed")
    rows = spark.read.table(state.clean)
    before = spark_rows(rows)
    for wrong in (rows.limit(799), rows.withColumn("title", F.trim("title")), rows.withColumn("body", F.lit(None).cast("string"))):
        with pytest.raises(compaction.ContentChanged):
            compaction.rewrite(state.clean, rows, wrong, None, F.lit(0))
    assert spark_rows(spark.read.table(state.clean)) == before
