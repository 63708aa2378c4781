"""Bronze parsing and ingest against a plain-Python reading of the same responses."""

from __future__ import annotations

import pytest

from compare import assert_same, normalized_rows, spark_rows
from duck_tables import duck
from plain_parse import bronze_rows, outcomes
from refinery.plans import bronze


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_response_outcomes(spark, folder):
    want = normalized_rows([(o["response_id"], o["source_id"], o["entity"],
                             "loaded" if o["cause"] is None else "failed",
                             len(o["records"]) if o["cause"] is None else 0, o["cause"]) for o in outcomes(folder)])
    assert spark_rows(bronze.response_batch_outcomes(spark, folder)) == want


def test_response_outcomes_sql(spark, folder):
    assert_same(bronze.response_batch_outcomes(spark, folder), duck(folder), bronze.RESPONSE_BATCH_OUTCOMES_SQL)


@pytest.mark.parametrize("entity", ["posts", "comments"])
def test_ingested_rows(spark, folder, entity):
    job = bronze.bronze_ingest_posts if entity == "posts" else bronze.bronze_ingest_comments
    assert spark_rows(job(spark, folder)) == normalized_rows(bronze_rows(folder, entity))


def test_fetch_outcome_summary(spark, folder):
    assert_same(bronze.fetch_outcome_summary(spark, folder), duck(folder), bronze.FETCH_OUTCOME_SUMMARY_SQL)


def test_schema_after_ingest(spark, folder):
    got = [tuple(r) for r in bronze.bronze_schema_after_ingest(spark, folder).orderBy("entity", "position").collect()]
    posts = [r[1:] for r in got if r[0] == "posts"]
    comments = [r[1:] for r in got if r[0] == "comments"]
    assert posts == [("id", 1, "BIGINT"), ("userId", 2, "BIGINT"), ("title", 3, "STRING"), ("body", 4, "STRING"),
                     ("ingestion_time", 5, "TIMESTAMP"), ("ingestion_date", 6, "DATE"), ("tag", 7, "STRING")]
    assert comments[:7] == [("id", 1, "BIGINT"), ("postId", 2, "BIGINT"), ("name", 3, "STRING"),
                            ("email", 4, "STRING"), ("body", 5, "STRING"), ("ingestion_time", 6, "TIMESTAMP"),
                            ("ingestion_date", 7, "DATE")]
    assert comments[7:] == [("meta", 8, "STRUCT<lang:STRING,score:DOUBLE>"), ("labels", 9, "ARRAY<STRING>")]


def test_parse_declared_schema(spark, folder):
    want = []
    con = duck(folder)
    declared = {sid for (sid,) in con.execute(
        "SELECT source_id FROM feed_sources WHERE declared_schema IS NOT NULL").fetchall()}
    for o in outcomes(folder):
        if o["source_id"] not in declared or o["cause"] is not None:
            continue
        for i, r in enumerate(o["records"]):
            for name, _ in o["kept"]:
                v = r.get(name)
                want.append((o["response_id"], i, name, None if v is None else str(v)))
    assert spark_rows(bronze.parse_declared_schema(spark, folder)) == normalized_rows(want)


def _kind(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "STRING"
    if all(isinstance(v, bool) for v in vals):
        return "BOOLEAN"
    if all(isinstance(v, int) and not isinstance(v, bool) for v in vals):
        return "BIGINT"
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
        return "DOUBLE"
    if all(isinstance(v, str) for v in vals):
        return "STRING"
    if all(isinstance(v, dict) for v in vals):
        names = sorted({k for v in vals for k in v})
        return "STRUCT<" + ",".join(f"{n}:{_kind([v.get(n) for v in vals])}" for n in names) + ">"
    if all(isinstance(v, list) for v in vals):
        return f"ARRAY<{_kind([x for v in vals for x in v])}>"
    return "STRING"


def test_infer_feed_schema(spark, folder):
    from plain_parse import load, parse_body, utc

    responses, sources = load(folder)
    seen = {}
    for rid, sid, url, at, attempt, status, body, error, copies in responses:
        src = sources.get(sid)
        if status != 200 or src is None:
            continue
        for r in parse_body(body) or []:
            for k, v in r.items():
                e = seen.setdefault((src[1], k), {"values": [], "present": 0, "nulls": 0, "times": []})
                e["values"].append(v)
                e["present"] += 1
                e["nulls"] += v is None
                e["times"].append(utc(at))
    want = normalized_rows([(e, f, _kind(d["values"]), d["present"], d["nulls"], min(d["times"]), max(d["times"]))
                            for (e, f), d in seen.items()])
    assert spark_rows(bronze.infer_feed_schema(spark, folder)) == want
