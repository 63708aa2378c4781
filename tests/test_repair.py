"""Repair of quarantined records, and replacing rows of tables across stops. Records are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from compare import assert_same, spark_rows
from duck_tables import duck
from refinery.plans import repair
from refinery.plans.entities import POSTS
from refinery.plans.silver import SilverTables, refine
from refinery.sources import rewrite
from refinery.sources.workspace import new_workspace


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_quarantine_repair(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(repair.quarantine_repair(spark, folder), duck(folder), repair.QUARANTINE_REPAIR_SQL)


def day(n):
    return datetime(2026, 3, n)


def posts(spark):
    rows = [(1, 7, "new", None, None, day(3)), (1, 7, "old", None, " ", day(2)), (1, 7, "older", "text", "x", day(1)),  # two sources
            (2, None, "t", "b", "x", day(2)), (2, None, "t", "b", "y", day(1)),  # nobody knows the author
            (3, 1, "t", "b", "x", day(1)), (None, 1, "t", "b", "x", day(1))]
    return spark.createDataFrame([(*r, r[5].date()) for r in rows],
                                 "id long, userId long, title string, body string, tag string, ingestion_time timestamp, ingestion_date date")


def split(spark, label):
    ws, bronze = new_workspace(spark, label), posts(spark)
    out = SilverTables.in_workspace(ws, "posts")
    refine(bronze, out, None, "posts", POSTS.keys, POSTS.payload)
    return ws, bronze, out


def test_repaired_records_move_once(spark):
    ws, bronze, out = split(spark, "repair_twice")
    kept = spark_rows(spark.read.table(out.quarantine).filter("id is null or id = 2"))
    assert repair.repair(spark, bronze, out, POSTS, ws.table("report")) == 1
    [fixed] = spark.read.table(out.clean).filter("id = 1").collect()
    assert (fixed["title"], fixed["body"], fixed["tag"], fixed["ingestion_time"]) == ("new", "text", " ", day(3))
    for _ in range(2):
        assert spark.read.table(out.clean).count() == 2
        assert spark_rows(spark.read.table(out.quarantine)) == kept
        assert repair.repair(spark, bronze, out, POSTS, ws.table("report")) == 0


def test_a_repair_stopped_after_its_first_write_is_completed(spark, monkeypatch):
    ws, bronze, out = split(spark, "repair_stop")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(repair, "replace_rows", stop)
    with pytest.raises(RuntimeError):
        repair.repair(spark, bronze, out, POSTS, ws.table("report"))
    monkeypatch.undo()
    assert repair.repair(spark, bronze, out, POSTS, ws.table("report")) == 0
    assert spark.read.table(out.clean).count() == 2 and spark.read.table(out.quarantine).filter("id = 1").count() == 0


def test_a_stopped_replacement_is_finished_by_the_next(spark, monkeypatch):
    table = new_workspace(spark, "replace").table("t")
    rows = [(1, "a"), (2, "a"), (3, "b'c"), (4, None), (5, "d")]
    spark.createDataFrame(rows, "n int, p string").write.partitionBy("p").saveAsTable(table)
    parts = [{"p": "a"}, {"p": "b'c"}, {"p": None}]
    finish = rewrite.finish_replacement
    calls = []
    monkeypatch.setattr(rewrite, "finish_replacement", lambda *a: calls.append(a) or (finish(*a) if len(calls) == 1 else None))
    rewrite.replace_rows(table, spark.createDataFrame([(9, "a"), (8, None)], "n int, p string"), parts)  # stops before it overwrites
    monkeypatch.undo()
    assert spark.read.table(table).count() == 5
    assert rewrite.finish_replacement(spark, table) and not rewrite.finish_replacement(spark, table)
    assert {tuple(r) for r in spark.read.table(table).collect()} == {(9, "a"), (8, None), (5, "d")}
    rewrite.replace_rows(table, spark.read.table(table).filter("n > 8"))
    assert spark.read.table(table).collect() == [(9, "a")]
