"""A plain-Python reading of the landed responses, used as the expected answer for the parse jobs."""

from __future__ import annotations

import datetime as dt
import json

import duckdb

INT, STR = "int", "str"
POST_KEPT = [("userId", INT), ("id", INT), ("title", STR), ("body", STR), ("tag", STR)]
COMMENT_KEPT = [("postId", INT), ("id", INT), ("name", STR), ("email", STR), ("body", STR),
                ("meta", None), ("labels", None)]
DDL_KINDS = {"BIGINT": INT, "STRING": STR}


def load(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    responses = con.execute(f"""
        SELECT response_id, any_value(source_id), any_value(url), any_value(requested_at), any_value(attempt),
               any_value(status), any_value(body), any_value(error), count(*)
        FROM read_parquet('{folder}/api_responses.parquet') GROUP BY response_id""").fetchall()
    sources = {r[0]: r for r in con.execute(
        f"SELECT source_id, entity, url, target_table, declared_schema FROM read_parquet('{folder}/feed_sources.parquet')"
    ).fetchall()}
    return responses, sources


def kept_fields(entity, declared):
    if declared:
        out = []
        for part in declared.split(","):
            name, kind = part.strip().split()
            out.append((name, DDL_KINDS[kind.upper()]))
        return out
    return POST_KEPT if entity == "posts" else COMMENT_KEPT


def parse_body(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if isinstance(v, dict):
        return [v]
    if isinstance(v, list) and all(isinstance(x, dict) for x in v):
        return v
    return None


def fits(value, kind):
    if kind is None or value is None:
        return True
    if kind == INT:
        return isinstance(value, int) and not isinstance(value, bool)
    return isinstance(value, str)


def classify(status, body, kept):
    """(cause or None, records)."""
    if status is None:
        return "timeout", []
    if status != 200:
        return f"http {status}", []
    recs = parse_body(body)
    if recs is None:
        return "malformed", []
    if not recs:
        return "empty", []
    for r in recs:
        for name, kind in kept:
            if not fits(r.get(name), kind):
                return "type mismatch", []
    return None, recs


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def outcomes(folder):
    responses, sources = load(folder)
    out = []
    for rid, sid, url, at, attempt, status, body, error, copies in responses:
        src = sources.get(sid)
        entity = src[1] if src else None
        cause, recs = classify(status, body, kept_fields(entity, src[4] if src else None))
        out.append(dict(response_id=rid, source_id=sid, entity=entity, requested_at=utc(at), cause=cause,
                        records=recs, kept=kept_fields(entity, src[4] if src else None)))
    return out


def bronze_rows(folder, entity):
    """Expected bronze rows as tuples in the given column order."""
    rows = []
    for o in outcomes(folder):
        if o["entity"] != entity or o["cause"] is not None:
            continue
        kept = dict(o["kept"])
        for r in o["records"]:
            at = o["requested_at"]
            if entity == "posts":
                vals = [r.get(c) if c in kept else None for c in ("id", "userId", "title", "body", "tag")]
            else:
                vals = [r.get(c) if c in kept else None for c in ("id", "postId", "name", "email", "body")]
                meta = r.get("meta") if "meta" in kept else None
                vals.append(None if not isinstance(meta, dict) else
                            (meta.get("lang"), None if meta.get("score") is None else float(meta["score"])))
                labels = r.get("labels") if "labels" in kept else None
                vals.append(None if not isinstance(labels, list) else tuple(labels))
            rows.append(tuple(vals) + (at, at.date()))
    return rows
