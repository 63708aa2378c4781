"""Reloading bronze days. Response bodies are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from compare import assert_same, spark_rows
from duck_tables import duck
from refinery.plans import bronze, reload
from refinery.sources import payloads, rewrite
from refinery.sources.workspace import new_workspace

FIELDS = payloads.SourceFields("posts", {})


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_bronze_reload_days(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(reload.bronze_reload_days(spark, folder), duck(folder), reload.BRONZE_RELOAD_DAYS_SQL)


def responses(spark, *bodies):
    rows = [(k, 1, datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(days=day), 200, body) for k, (day, body) in enumerate(bodies)]
    return payloads.classify(spark.createDataFrame(rows, "response_id long, source_id long, requested_at timestamp, status int, body string"), FIELDS)


def history(spark, label):
    table = new_workspace(spark, label).table("posts")
    rows = [(1, "a", "2026-03-01"), (1, "a", "2026-03-01"), (2, "b", "2026-03-02"), (3, "c", "2026-03-03"), (4, "d", None)]
    (spark.createDataFrame(rows, "id long, title string, day string").selectExpr("id", "title", "cast(day as timestamp) ingestion_time", "cast(day as date) ingestion_date")
     .write.partitionBy("ingestion_date").saveAsTable(table))
    return table


LANDED = [(0, '[{"id": 7, "title": "n", "tag": "x"}, {"id": 7, "title": "n", "tag": "x"}]'), (1, '[{"id": "rejected"}]'), (2, "[]"), (5, '{"id": 8}')]


def test_days_with_new_rows_are_replaced_and_others_kept(spark):
    table = history(spark, "reload_twice")
    for _ in range(2):
        assert len(reload.reload_days(spark, responses(spark, *LANDED), FIELDS, table)) == 2
        got = {(r["id"], r["title"], r["tag"], str(r["ingestion_date"])) for r in spark.read.table(table).collect()}
        assert got == {(7, "n", "x", "2026-03-01"), (2, "b", None, "2026-03-02"), (3, "c", None, "2026-03-03"), (4, "d", None, "None"),
                       (8, None, None, "2026-03-06")}
        assert spark.read.table(table).count() == 6 and "body" not in spark.read.table(table).columns
    assert reload.reload_days(spark, responses(spark).filter("false"), FIELDS, table) == []


def test_a_reload_that_stops_between_two_days_is_completed(spark, monkeypatch):
    whole, table = history(spark, "reload_whole"), history(spark, "reload_stopped")
    reload.reload_days(spark, responses(spark, *LANDED), FIELDS, whole)

    def stop(*_):
        raise RuntimeError("stopped")

    landed = [*LANDED, (1, '[{"id": 9}]')]
    monkeypatch.setattr(rewrite, "overwriting_partitions", stop)  # the new rows are stored, no day is replaced yet
    with pytest.raises(RuntimeError):
        reload.reload_days(spark, responses(spark, *landed), FIELDS, table)
    monkeypatch.undo()
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (ingestion_date = '2026-03-01')")  # as if the stop had come between deleting and writing
    reload.reload_days(spark, responses(spark).filter("false"), FIELDS, table)
    assert spark.read.table(table).filter("ingestion_date = '2026-03-02'").select("id").collect() == [(9,)]
    assert spark_rows(spark.read.table(table).filter("ingestion_date <> '2026-03-02'")) == spark_rows(
        spark.read.table(whole).filter("ingestion_date <> '2026-03-02'"))
