"""The as-of join and the reports on it. Comments and posts are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from compare import assert_same
from duck_tables import duck
from refinery.operators.asof import as_of_join
from refinery.plans import gold, history

START = datetime(2026, 3, 1)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_comment_post_as_of(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(history.comment_post_as_of(spark, folder), duck(folder), history.COMMENT_POST_AS_OF_SQL)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_engagement_cube(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(gold.engagement_cube(spark, folder), duck(folder), gold.ENGAGEMENT_CUBE_SQL)


def test_hot_keys_null_times_and_late_versions(spark):
    rng = random.Random(1)
    versions = [(k, START + timedelta(hours=h), f"{k}-{h}") for k in range(6) for h in rng.sample(range(100), 20)]
    events = [(i, rng.choice([0] * 9 + [1, 2, 7, None]), START + timedelta(hours=rng.randrange(-5, 110)) if i % 9 else None) for i in range(3000)]
    df = as_of_join(spark.createDataFrame(events, "i int, k int, at timestamp"),
                    spark.createDataFrame(versions + [(0, None, "x"), (None, START, "y")], "k int, since timestamp, v string"),
                    "k", "k", "at", "since")

    def plain(k, at):
        held = [v for v in versions if v[0] == k and at is not None and v[1] <= at]
        return max(held, key=lambda v: v[1])[2] if held else None

    assert sorted((r["i"], r["in_force"] and r["in_force"]["v"]) for r in df.collect()) == [(i, plain(k, at)) for i, k, at in events]


def test_events_meet_their_versions_without_a_join_of_both(spark, sf001):
    plan = history.comment_post_as_of(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "PythonUDF" not in plan and "Join Cross" not in plan


def test_cube_totals(spark, sf001):
    cube = gold.engagement_cube(spark, sf001).collect()
    total = [r for r in cube if r["level"] == "all"][0]
    assert sum(r["comments"] for r in cube if r["level"] == "tag") == total["comments"] == gold.comment_post_join(spark, sf001).count()
    none = spark.createDataFrame([], "week date, tag string, postId long, email string, comments long")
    assert gold.cube_engagement(none).count() == 0
