"""Whole refreshes against a plain-Python run of the same steps."""

from __future__ import annotations

import duckdb
import pytest

from compare import normalized_rows, spark_rows
from plain_parse import bronze_rows, outcomes
from plain_silver import marts, split
from refinery.plans import pipeline

POST_COLUMNS = ["id", "userId", "title", "body", "tag", "ingestion_time", "ingestion_date"]
COMMENT_COLUMNS = ["id", "postId", "name", "email", "body", "meta", "labels", "ingestion_time", "ingestion_date"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _landed(folder, table, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    have = [c for c in columns if c not in ("meta", "labels")]
    rows = con.execute(f"SELECT {', '.join(have)} FROM read_parquet('{folder}/{table}.parquet')").fetchall()
    from plain_parse import utc

    out = []
    for r in rows:
        d = dict(zip(have, r))
        d["ingestion_time"] = None if d["ingestion_time"] is None else utc(d["ingestion_time"])
        out.append(tuple(d.get(c) for c in columns))
    return out


def test_end_to_end_refresh(spark, folder):
    posts = _landed(folder, "post_versions", POST_COLUMNS) + bronze_rows(folder, "posts")
    comments = _landed(folder, "comment_versions", COMMENT_COLUMNS) + bronze_rows(folder, "comments")
    # Silver ranks in table order: landed columns first, then the columns ingest added.
    post_payload = ["id", "userId", "title", "body", "tag"]
    comment_payload = ["id", "postId", "name", "email", "body", "meta", "labels"]
    sp = split(posts, POST_COLUMNS, ["id"], post_payload)
    sc = split(comments, COMMENT_COLUMNS, ["id"], comment_payload)
    want = marts([(r[0], r[1]) for r in sp["clean"]], [r[1] for r in sc["clean"]])
    assert spark_rows(pipeline.end_to_end_refresh(spark, folder)) == normalized_rows(want)


def test_stage_audit_records(spark, folder):
    rows = pipeline.stage_audit_records(spark, folder).collect()
    expected_bronze = {o["response_id"]: o for o in outcomes(folder) if o["entity"] is not None}
    bronze_rows_ = [r for r in rows if r["layer"] == "bronze"]
    assert len(bronze_rows_) == len(expected_bronze)
    assert sorted((r["status"], r["record_count"]) for r in bronze_rows_) == sorted(
        ("SUCCESS", len(o["records"])) if o["cause"] is None else ("FAILED", None) for o in expected_bronze.values())
    assert sorted((r["layer"], r["table_name"], r["status"]) for r in rows if r["layer"] != "bronze") == [
        ("gold", "gold_aggregation", "SUCCESS"), ("silver", "comments", "SUCCESS"), ("silver", "posts", "SUCCESS")]
    assert all(r["start_time"] <= r["end_time"] for r in rows)
    assert all((r["error_message"] == "") == (r["status"] == "SUCCESS") for r in rows)
    assert len({r["audit_id"] for r in rows}) == len(rows)


def test_config_driven_refresh(spark, folder):
    from plain_parse import kept_fields, load

    _, sources = load(folder)
    con = duckdb.connect()
    cfg = {r[0]: r for r in con.execute(
        f"SELECT source_id, entity, target_table, key_columns, required_columns, declared_schema, enabled "
        f"FROM read_parquet('{folder}/feed_sources.parquet')").fetchall()}
    per_source = {}
    for o in outcomes(folder):
        if o["cause"] is None:
            per_source.setdefault(o["source_id"], []).append(o)
    want = []
    for sid, (_, entity, target, keys, required, declared, enabled) in cfg.items():
        if not enabled:
            continue
        kept = [n for n, _ in kept_fields(entity, declared)]
        rows = []
        for o in per_source.get(sid, []):
            for r in o["records"]:
                vals = []
                for c in kept:
                    v = r.get(c)
                    if c == "meta":
                        v = None if not isinstance(v, dict) else (
                            v.get("lang"), None if v.get("score") is None else float(v["score"]))
                    elif c == "labels":
                        v = None if not isinstance(v, list) else tuple(v)
                    vals.append(v)
                at = o["requested_at"]
                rows.append(tuple(vals) + (at, at.date()))
        s = split(rows, kept + ["ingestion_time", "ingestion_date"], list(keys), kept,
                  None if required is None else list(required))
        want.append((sid, target, len(rows), len(s["clean"]), len(s["quarantine"]), len(s["duplicates"])))
    assert spark_rows(pipeline.config_driven_refresh(spark, folder)) == normalized_rows(want)
    assert spark_rows(pipeline.source_routing(spark, folder)) == normalized_rows(want)


def test_injected_run_time_is_shared(spark, sf001):
    import datetime as dt

    from refinery.sources.workspace import new_workspace

    at = dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    ws = new_workspace(spark, "fixed_run")
    pipeline.run_all(spark, sf001, ws, run_at=at)
    rows = spark.read.table(ws.table("audit_log")).collect()
    times = {r["start_time"] for r in rows} | {r["end_time"] for r in rows}
    assert len(times) == 1 and len(rows) > 3
