"""Hand-made edge cases: routing, reasons and marts; schema growth; failures; payload shapes."""

from __future__ import annotations

import datetime as dt
import json

import pytest


from refinery.operators import marts
from refinery.operators.quality import split_versions
from refinery.sources import payloads, tables
from refinery.sources.audit import AuditLog
from refinery.sources.workspace import new_workspace

T1 = dt.datetime(2024, 1, 1, 6, 0, tzinfo=dt.timezone.utc)
T2 = T1 + dt.timedelta(days=1)
POSTS = "id bigint, userId bigint, title string, body string, ingestion_time timestamp, ingestion_date date"
COMMENTS = ("id bigint, postId bigint, name string, email string, body string, ingestion_time timestamp, "
            "ingestion_date date")


def _post(i, u, t, b, at):
    return (i, u, t, b, at, None if at is None else at.date())


# Made-up posts and comments covering each routing rule; expected route and reason alongside.
POST_ROWS = [
    (_post(1, 10, "a", "old", T1), "duplicates", None), (_post(1, 10, "a", "new", T2), "clean", None),
    (_post(2, 10, "b", "x", T1), "clean", None), (_post(3, 20, "c", "x", T1), "duplicates", None),
    (_post(3, 20, "c", None, T2), "quarantine", "body is NULL"),
    (_post(4, None, None, "x", T1), "quarantine", "userId is NULL; title is NULL"),
    (_post(None, 30, "d", "x", T1), "duplicates", None), (_post(None, 30, "e", "x", T2), "quarantine", "id is NULL"),
    (_post(5, 40, "", "x", T1), "clean", None), (_post(6, 50, "f", "p", T1), "clean", None),
    (_post(6, 50, "f", "q", T1), "duplicates", None), (_post(7, 60, "g", "x", None), "clean", None),
]
COMMENT_ROWS = [
    ((100, 1, "n", "a@example.com", "x", T1, T1.date()), "duplicates"),
    ((100, 2, "n", "a@example.com", "x", T2, T2.date()), "clean"),
    ((101, 1, "n", "b@example.com", "x", T1, T1.date()), "clean"),
    ((102, 1, "n", "b@example.com", "x", T1, T1.date()), "clean"),
    ((103, 3, "n", "c@example.com", "x", T1, T1.date()), "clean"),
    ((104, 99, "n", "d@example.com", "x", T1, T1.date()), "clean"),
    ((105, None, "n", "e@example.com", "x", T1, T1.date()), "quarantine"),
    ((106, 5, "n", None, "x", T1, T1.date()), "quarantine"),
    ((107, 6, "n", "f@example.com", "x", T1, T1.date()), "clean"),
]


def test_edge_routing_and_reasons(spark):
    df = spark.createDataFrame([r for r, _, _ in POST_ROWS], POSTS)
    got = sorted(((tuple(r[:6]), r["route"], r["error_reason"]) for r in split_versions(df).collect()), key=repr)
    want = sorted(((tuple(_norm(v) for v in r), route, reason) for r, route, reason in POST_ROWS), key=repr)
    assert got == want


def _norm(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def test_edge_marts(spark):
    posts = split_versions(spark.createDataFrame([r for r, _, _ in POST_ROWS], POSTS)).filter("route = 'clean'")
    comments = split_versions(spark.createDataFrame([r for r, _ in COMMENT_ROWS], COMMENTS))
    assert sorted(((r[0], r[1]) for r in comments.select("id", "route").collect()), key=repr) == sorted(
        ((r[0], route) for r, route in COMMENT_ROWS), key=repr)
    clean = comments.filter("route = 'clean'")
    assert sorted(map(tuple, marts.user_activity(posts).collect())) == [(10, 2), (40, 1), (50, 1), (60, 1)]
    assert sorted(map(tuple, marts.comments_per_post(clean).collect())) == [(1, 2), (2, 1), (3, 1), (6, 1), (99, 1)]
    assert sorted(map(tuple, marts.user_engagement(posts, clean).collect())) == [(10, 3), (50, 1)]


def test_schema_growth_and_conflicts(spark):
    ws = new_workspace(spark, "growth")
    name = ws.table("bronze")
    first = spark.createDataFrame([(1, "a", T1, T1.date())], "id bigint, title string, ingestion_time timestamp, "
                                                             "ingestion_date date")
    tables.append_evolving(first, name, ["ingestion_date"])
    second = spark.createDataFrame([(2, "t", T2, T2.date())], "id bigint, tag string, ingestion_time timestamp, "
                                                             "ingestion_date date")
    tables.append_evolving(second, name, ["ingestion_date"])
    rows = {r["id"]: r for r in spark.read.table(name).collect()}
    assert rows[1]["tag"] is None and rows[2]["title"] is None and rows[2]["tag"] == "t"
    assert [f.name for f in tables.columns(spark, name)] == ["id", "title", "ingestion_time", "ingestion_date", "tag"]
    clash = spark.createDataFrame([("x", T2, T2.date())], "id string, ingestion_time timestamp, ingestion_date date")
    with pytest.raises(tables.SchemaConflict):
        tables.append_evolving(clash, name, ["ingestion_date"])
    assert spark.read.table(name).count() == 2


def test_failed_stage_is_logged_and_reraised(spark):
    ws = new_workspace(spark, "failure")
    audit = AuditLog(spark, ws.table("audit_log"))
    with pytest.raises(ZeroDivisionError):
        with audit.stage("silver", "posts"):
            1 / 0
    with audit.stage("gold", "gold_aggregation") as run:
        run.count = 3
    rows = {r["layer"]: r for r in audit.read().collect()}
    assert rows["silver"]["status"] == "FAILED" and rows["silver"]["record_count"] is None
    assert rows["silver"]["error_message"].startswith("ZeroDivisionError")
    assert rows["gold"]["status"] == "SUCCESS" and rows["gold"]["record_count"] == 3
    assert rows["gold"]["error_message"] == ""


# Made-up response bodies, one per payload shape the parser must handle.
BODIES = [
    (1, 200, json.dumps([{"id": 1, "userId": 10, "title": "a", "body": "x"}]), None, 1),
    (2, 200, json.dumps([{"id": 2, "userId": 10, "title": "a", "body": "x", "tag": "t"}]), None, 1),
    (3, 200, json.dumps([{"id": 3, "userId": 10, "title": "a"}]), None, 1),
    (4, 200, json.dumps({"id": 4}), None, 1),
    (5, 200, json.dumps([{"id": "q", "userId": 1}]), "type mismatch", 0),
    (6, 200, "[]", "empty", 0),
    (7, 200, "{oops", "malformed", 0),
    (8, 404, '{"error": "not found"}', "http 404", 0),
    (9, 500, None, "http 500", 0),
    (10, None, None, "timeout", 0),
    (11, 200, json.dumps([{"id": 5, "userId": 1.5}]), "type mismatch", 0),
    (12, 200, json.dumps([1, 2]), "malformed", 0),
    (13, 200, json.dumps([{"id": 6, "userId": None, "title": "é 😀", "body": "line\nbreak"}]), None, 1),
]


def test_payload_shapes(spark):
    df = spark.createDataFrame([(rid, 1, s, b) for rid, s, b, _, _ in BODIES],
                               "response_id bigint, source_id bigint, status int, body string")
    fields = payloads.SourceFields("posts", {})
    got = {r["response_id"]: (r["cause"], r["records"]) for r in payloads.classify(df, fields).collect()}
    assert got == {rid: (cause, n) for rid, _, _, cause, n in BODIES}
    recs = {r["id"]: r for r in payloads.records(payloads.classify(df, fields), fields).collect()}
    assert recs[2]["tag"] == "t" and recs[3]["body"] is None and recs[4]["userId"] is None
    assert recs[6]["title"] == "é 😀" and recs[6]["body"] == "line\nbreak"


def test_nested_fields_are_carried(spark):
    body = json.dumps([{"id": 1, "postId": 2, "meta": {"lang": "en", "score": 3}, "labels": ["a", None]}])
    df = spark.createDataFrame([(1, 1, 200, body)], "response_id bigint, source_id bigint, status int, body string")
    fields = payloads.SourceFields("comments", {})
    r = payloads.records(payloads.classify(df, fields), fields).collect()[0]
    assert r["meta"]["lang"] == "en" and r["meta"]["score"] == 3.0 and list(r["labels"]) == ["a", None]


def test_declared_schema_rejects_a_mistyped_field(spark):
    df = spark.createDataFrame([(1, 7, 200, json.dumps([{"id": 1}, {"id": "x"}])), (2, 7, 200, '{"id": 3}')],
                               "response_id bigint, source_id bigint, status int, body string")
    fields = payloads.SourceFields("posts", {7: payloads.declared_fields("id BIGINT")})
    got = {r["response_id"]: r["cause"] for r in payloads.classify(df, fields).collect()}
    assert got == {1: "type mismatch", 2: None}



def test_strict_ingest_fails_before_writing(spark):
    from refinery.plans import bronze

    # Made-up landed responses: one empty array and one timeout, nothing to load.
    responses = spark.createDataFrame(
        [(1, 1, "http://feed.invalid/p?page=0", T1, 1, 200, "[]", None, "posts", "posts"),
         (2, 1, "http://feed.invalid/p?page=1", T1, 1, None, None, "timeout", "posts", "posts")],
        "response_id bigint, source_id bigint, url string, requested_at timestamp, attempt int, status int, "
        "body string, error string, entity string, target_table string")
    fields = payloads.SourceFields("posts", {})
    ws = new_workspace(spark, "strict")
    with pytest.raises(bronze.NoRecords):
        bronze.ingest(spark, payloads.classify(responses, fields), fields, ws.table("bronze"), None,
                      ws.table("ledger"), strict=True)
    assert not spark.catalog.tableExists(ws.table("bronze"))


def test_valid_and_quarantine_rows_are_complements(spark):
    from refinery.operators.quality import quarantine_rows, valid_rows

    # Made-up rows: empty strings, NaN and arrays holding NULL are present; only SQL NULL fails.
    df = spark.createDataFrame([(1, "", float("nan"), ["a", None]), (2, None, 1.0, ["b"]), (3, "x", None, None)],
                               "id bigint, s string, d double, a array<string>")
    good = {r["id"] for r in valid_rows(df).collect()}
    bad = {r["id"]: r["error_reason"] for r in quarantine_rows(df).collect()}
    assert good == {1} and bad == {2: "s is NULL", 3: "d is NULL; a is NULL"}


def test_interrupted_ingest_loads_each_response_once(spark, monkeypatch):
    from refinery.plans import bronze

    # Made-up landed responses; the first one holds two identical records, which must both survive.
    rec = {"id": 1, "userId": 10, "title": "a", "body": "x"}
    responses = spark.createDataFrame(
        [(1, 1, "http://feed.invalid/p?page=0", T1, 1, 200, json.dumps([rec, rec]), None, "posts", "posts"),
         (2, 1, "http://feed.invalid/p?page=1", T2, 1, 200, json.dumps([{"id": 2}]), None, "posts", "posts")],
        "response_id bigint, source_id bigint, url string, requested_at timestamp, attempt int, status int, "
        "body string, error string, entity string, target_table string")
    fields = payloads.SourceFields("posts", {})
    classified = payloads.classify(responses, fields)
    ws = new_workspace(spark, "interrupted")
    table, ledger = ws.table("bronze"), ws.table("ledger")
    real_append = tables.append_evolving

    def crash_before_done(df, name, *args, **kwargs):
        if name == ledger and "state" in df.columns and df.filter("state = 'done'").limit(1).count():
            raise RuntimeError("stopped after the rows were written")
        return real_append(df, name, *args, **kwargs)

    monkeypatch.setattr(bronze.tables, "append_evolving", crash_before_done)
    with pytest.raises(RuntimeError):
        bronze.ingest(spark, classified, fields, table, None, ledger)
    monkeypatch.setattr(bronze.tables, "append_evolving", real_append)
    assert spark.read.table(table).count() == 3
    bronze.ingest(spark, classified, fields, table, None, ledger)
    bronze.ingest(spark, classified, fields, table, None, ledger)
    ids = sorted(r["id"] for r in spark.read.table(table).collect())
    assert ids == [1, 1, 2]
