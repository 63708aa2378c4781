"""Feeds that misbehave: trailing text, endless pages, sources without history, near-simultaneous rows."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from refinery.sources.payloads import SourceFields, classify, records, records_of


def test_only_whole_json_bodies_have_records(spark):
    # Bodies made up for the test.
    bodies = {'[{"id": 1}]': 1, ' {"id": 1} ': 1, '[]': 0, '[{"id": 1}] trailing': None, '{"id": 1}{"id": 2}': None,
              '[{"id": 1}': None, '': None, '7': None, '[1]': None}
    rows = spark.createDataFrame([(b,) for b in bodies] + [(None,)], "body string")
    found = {r[0]: r[1] for r in rows.select("body", F.size(records_of(F.col("body")))).collect()}
    assert {b: (None if n in (None, -1) else n) for b, n in found.items()} == bodies | {None: None}


def made_up_pages(url, timeout):
    # Made-up endpoints: one holds three pages, the other repeats one page whatever is asked for.
    page = int(url.split("page=")[1])
    if "same" in url:
        return 200, '[{"id": 1}]'
    return 200, json.dumps([{"id": page}] if page < 3 else [])


def made_up_long_feed(url, timeout):
    # A made-up endpoint of 300 pages, some of which never answer, with a query of its own.
    assert url.startswith("http://feed.invalid/p?kind=a%20b&page=")
    page = int(url.split("page=")[1].split("&")[0])
    if page in (0, 7, 150, 151):
        raise TimeoutError("read timed out")
    return 200, json.dumps([{"id": page}] if page < 300 else [])


def made_up_silence(url, timeout):
    # A made-up endpoint that never answers.
    raise TimeoutError("read timed out")


def test_bodies_with_a_repeated_key_are_loaded(spark):
    body = '[{"id": 1, "id": 2, "title": "t"}]'
    rows = spark.createDataFrame([(1, 200, body)], "source_id bigint, status int, body string")
    fields = SourceFields("posts", {})
    [record] = records(classify(rows, fields), fields).collect()
    assert (record["id"], record["title"]) == (2, "t")
