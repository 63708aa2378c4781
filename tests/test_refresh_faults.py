"""Refreshes that break, grow, replay or write to chosen schemas. Response bodies are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from refinery.operators import merge
from refinery.plans import bronze, pipeline
from refinery.sources import payloads, tables
from refinery.sources.audit import AuditLog
from refinery.sources.workspace import Layers, new_workspace

AT = datetime(2026, 3, 1, tzinfo=timezone.utc)
FIELDS = payloads.SourceFields("comments", {})


def classified(spark, bodies):
    rows = [(i, 1, "http://feed.invalid", AT, 1, 200, b, None, "comments") for i, b in enumerate(bodies)]
    return payloads.classify(spark.createDataFrame(
        rows, "response_id long, source_id long, url string, requested_at timestamp, attempt int, status int, "
              "body string, error string, target_table string"), FIELDS)


def bronze_table(spark, ws):
    table = ws.table("comments")
    schema = spark.createDataFrame([], "id long, postId long, name string, email string, body string, "
                                       "ingestion_time timestamp, ingestion_date date").schema
    bronze.create_bronze_like(spark, schema, table)
    return table


def test_bronze_gets_only_columns_that_accepted_records_hold(spark):
    ws = new_workspace(spark, "growth")
    table = bronze_table(spark, ws)
    rejected = '[{"id": "x", "meta": {"lang": "en"}}]'
    bronze.ingest(spark, classified(spark, ['[{"id": 1, "labels": ["a"]}]', rejected]), FIELDS, table, None, ws.table("ledger"))
    names = [f.name for f in tables.columns(spark, table)]
    assert "labels" in names and "meta" not in names


def test_broken_bronze_write_is_logged_and_raised(spark):
    ws = new_workspace(spark, "broken")
    table = ws.table("comments")
    spark.sql(f"CREATE TABLE {table} (id string, ingestion_date date) USING parquet")
    audit = AuditLog(spark, ws.table("audit_log"))
    with pytest.raises(tables.SchemaConflict):
        bronze.ingest(spark, classified(spark, ['{"id": 1}']), FIELDS, table, audit, ws.table("ledger"))
    [run] = audit.read().collect()
    assert (run["layer"], run["table_name"], run["status"]) == ("bronze", "comments", "FAILED")
    assert "column id" in run["error_message"]


def test_refresh_into_chosen_schemas(spark, sf001):
    layers = Layers("spark_catalog", "chosen_raw", "chosen_split", "chosen_marts")
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in pipeline.refresh_layers(spark, sf001, layers).collect()}
    assert len(counts) == 11
    for entity in ("posts", "comments"):
        parts = sum(n for (layer, name), n in counts.items() if layer == "silver" and name.startswith(entity))
        assert parts == counts["bronze", entity] > 0
    again = pipeline.named_layers_refresh(spark, sf001).collect()
    assert {(r["layer"], r["table_name"]): r["row_count"] for r in again} == counts


def test_refresh_without_records_writes_no_data(spark, sf001, tmp_path):
    for name in ("feed_sources", "post_versions", "comment_versions", "api_responses"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        rows.filter("false" if name == "api_responses" else "true").write.parquet(f"{tmp_path}/{name}.parquet")
    layers = Layers("spark_catalog", "idle_raw", "idle_split", "idle_marts")
    with pytest.raises(bronze.NoRecords, match="No data fetched from API"):
        pipeline.refresh_layers(spark, str(tmp_path), layers)
    assert [t.name for s in ("idle_raw", "idle_split", "idle_marts") for t in spark.catalog.listTables(f"spark_catalog.{s}")] == ["audit_log"]
    assert [r["status"] for r in spark.read.table(layers.table("audit_log")).collect()] == ["FAILED"]


def test_bucket_count_follows_the_size_and_stays_with_the_table(spark):
    assert merge.buckets_for(0) < merge.buckets_for(10**8) < merge.buckets_for(10**12) == merge.MOST_BUCKETS
    table = new_workspace(spark, "buckets").table("t")
    merge.create_bucketed(spark.range(100), table, ["id"], 12)
    assert merge.bucket_count(spark, table) == 12


def test_sources_are_filtered_before_bodies_are_shuffled(spark, sf001):
    source = bronze.load_sources(spark, sf001)[0]
    plan = bronze.landed_by(spark, sf001, source)._jdf.queryExecution().executedPlan().toString()
    own, copies = plan.split("InMemoryRelation", 1)
    assert f"EqualTo(source_id,{source.source_id})" in own + copies and "hashpartitioning" not in own


@pytest.mark.parametrize("most", [bronze.MOST_REPEATED, 0])
def test_copies_are_dropped_without_shuffling_bodies(spark, sf001, tmp_path, monkeypatch, most):
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    responses.unionByName(responses.limit(5)).unionByName(responses.limit(2)).repartition(4).write.parquet(str(tmp_path / "landed"))
    monkeypatch.setattr(bronze, "MOST_REPEATED", most)
    once = bronze.landed_once(spark.read.parquet(str(tmp_path / "landed")))
    plan = once._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert ("hashpartitioning" in plan) == (most == 0)
    assert sorted(map(str, once.collect())) == sorted(map(str, responses.distinct().collect()))
