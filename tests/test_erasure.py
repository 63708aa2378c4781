"""Erasing a commenter. Comments, addresses and response bodies are made up for the tests."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from duck_tables import duck
from refinery.functions.bodies import parts, without
from refinery.plans import bronze, erasure
from refinery.plans.gold import GoldTables, publish
from refinery.plans.silver import SilverTables, refine
from refinery.sources import tables
from refinery.sources.workspace import new_workspace

BOT = "bot@x.example"


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_erase_commenter(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(erasure.erase_commenter(spark, folder), duck(folder), erasure.ERASE_COMMENTER_SQL)


@pytest.mark.parametrize("body, cut, left", [
    ('[ {"id": 1, "v": 1.50} , {"id":2},\\n{"id": 3, "e": "\\u00e9, ]"} ]', {2}, '[ {"id": 1, "v": 1.50} , {"id": 3, "e": "\\u00e9, ]"} ]'),
    ('[{"id": 1}, {"id": 2}]', {1, 2}, "[]"), ('[{"id": 1}, {"id": 2}]', {2}, '[{"id": 1}]'), ('[{"id": 1}, {"id": 2}]', set(), '[{"id": 1}, {"id": 2}]'),
    (' {"id": 1} ', {1}, "[]"), ("[]", set(), "[]"), ('[{"id": 1}, {"id": 2, "email": "a@', {2}, '[{"id": 1}'),
    ('[{"id": 1}, {"id": 2, "m": {"x', {1}, '[{"id": 2, "m": {"x'), ('[7, {"id": true}, {"id": "2"}]', {2}, '[7, {"id": true}, {"id": "2"}]')])
def test_bodies_lose_only_the_given_records(body, cut, left):
    body, left = body.replace("\\n", "\n"), left.replace("\\n", "\n")
    assert without(body, [p[:2] for p in parts(body) if p[2] in cut]) == left


def layers(spark, label):
    ws = new_workspace(spark, label)
    rows = [(1, 5, "n", " BOT@x.example\t", "b", 2), (1, 5, "n", "other@x.example", "b", 1), (2, 5, "n", "a@x.example", "b", 1), (3, 6, "n", None, "b", 3),
            (None, 5, "n", BOT, "b", 9), (None, 5, "n", "a@x.example", "b", 1), (None, 5, "n", None, "b", 2), (4, 6, "n", BOT, "b", 3)]
    df = spark.createDataFrame(rows, "id long, postId long, name string, email string, body string, d int").select(
        "id", "postId", "name", "email", "body", F.timestamp_seconds(F.lit(1772323200) + F.col("d") * 86400).alias("ingestion_time")).withColumn(
        "ingestion_date", F.to_date("ingestion_time"))
    table, silver, gold = ws.table("comments"), SilverTables.in_workspace(ws, "comments"), GoldTables.in_workspace(ws)
    tables.append_evolving(df, table, [bronze.BRONZE_PARTITION])
    refine(spark.read.table(table), silver, None, "comments")
    posts = spark.createDataFrame([(5, 50), (6, 60)], "id long, userId long")
    publish(posts, spark.read.table(silver.clean), gold, None)
    body = json.dumps([{"id": 1, "email": "other@x.example"}, {"id": 2, "email": "a@x.example", "n": 1.0}, {"id": 9, "email": " Bot@X.example"}])
    landed = [(1, 101, body, "2026-03-01"), (1, 101, body, "2026-03-01"), (2, 101, None, "2026-03-01"), (3, 7, body, "2026-03-02")]
    tables.append_evolving(spark.createDataFrame(landed, "response_id long, source_id long, body string, on string").selectExpr(
        "response_id", "source_id", "body", f"cast(on as date) {erasure.LANDED_ON}"), ws.table("responses"), [erasure.LANDED_ON])
    return table, silver, gold, posts, ws.table("responses"), body


def erased(spark, table, silver, gold, responses):
    return [spark_rows(spark.read.table(t)) for t in (table, silver.clean, silver.quarantine, silver.duplicates, gold.comments_per_post,
                                                      gold.user_engagement, responses)]


def test_every_layer_loses_the_commenter_and_nobody_else(spark, monkeypatch):
    table, silver, gold, posts, responses, body = layers(spark, "erase")
    everything = (BOT, table, silver, gold, posts, responses, [101])
    stored = erasure.erase_from_days

    def stop(*args):
        if args[1] == table:
            raise RuntimeError("stopped")
        return stored(*args)

    monkeypatch.setattr(erasure, "erase_from_days", stop)
    with pytest.raises(RuntimeError):
        erasure.erase(spark, *everything)
    monkeypatch.undo()
    for _ in range(2):
        erasure.erase(spark, *everything)
        assert {(r["id"], r["email"]) for r in spark.read.table(table).collect()} == {(2, "a@x.example"), (3, None), (None, "a@x.example"), (None, None)}
        assert [r["id"] for r in spark.read.table(silver.clean).collect()] == [2]
        # The commenter held the latest version without id; the next one takes its place.
        assert {(r["id"], r["email"]) for r in spark.read.table(silver.quarantine).collect()} == {(3, None), (None, None)}
        assert [(r["id"], r["email"]) for r in spark.read.table(silver.duplicates).collect()] == [(None, "a@x.example")]
        assert spark_rows(spark.read.table(gold.comments_per_post)) == [(5, 1)] and spark_rows(spark.read.table(gold.user_engagement)) == [(50, 1)]
        kept = '[{"id": 2, "email": "a@x.example", "n": 1.0}]'
        assert sorted((r["response_id"], r["body"] or "") for r in spark.read.table(responses).collect()) == [(1, kept), (1, kept), (2, ""), (3, body)]


def test_bodies_are_taken_apart_a_few_at_a_time(spark, monkeypatch):
    @F.pandas_udf("string")
    def few(bodies: pd.Series) -> pd.Series:
        assert len(bodies) <= 100
        return bodies

    parts_of, cut = erasure.body_parts, erasure.body_without
    monkeypatch.setattr(erasure, "body_parts", lambda body: parts_of(few(body)))
    monkeypatch.setattr(erasure, "body_without", lambda body, spans: cut(few(body), spans))
    table, silver, gold, posts, responses, body = layers(spark, "few")
    more = spark.range(1000).select((F.col("id") + 10).alias("response_id"), F.lit(101).cast("bigint").alias("source_id"), F.lit(body).alias("body"),
                                    F.to_date(F.lit("2026-03-01")).alias(erasure.LANDED_ON))
    tables.append_evolving(more.coalesce(1), responses)
    erasure.erase(spark, BOT, table, silver, gold, posts, responses, [101])
    assert spark.read.table(responses).filter("response_id >= 10").select("body").distinct().count() == 1
    assert spark.read.table(responses).filter("body like '%other@%'").count() == 1
