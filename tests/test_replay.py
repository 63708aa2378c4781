"""The one-pass replay against the literal schedule of one split per day."""

from __future__ import annotations

import pytest

from compare import assert_same
from duck_tables import duck
from refinery.plans import replay


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_daily_backfill_snapshots(spark, folder):
    assert_same(replay.daily_backfill_snapshots(spark, folder), duck(folder), replay.DAILY_BACKFILL_SNAPSHOTS_SQL)


def test_repeated_silver_runs(spark, folder):
    assert_same(replay.repeated_silver_runs(spark, folder), duck(folder), replay.REPEATED_SILVER_RUNS_SQL)


def test_backfill_is_monotone_and_matches_replay(spark, sf001):
    days = replay.daily_backfill_snapshots(spark, sf001).orderBy("day").collect()
    assert all(a["bronze_rows"] <= b["bronze_rows"] for a, b in zip(days, days[1:]))
    runs = {r["table_name"]: r["rows"] for r in replay.repeated_silver_runs(spark, sf001).collect()}
    assert runs["quarantine"] == sum(d["quarantine_rows"] for d in days)
    assert runs["duplicates"] == sum(d["duplicate_rows"] for d in days)
