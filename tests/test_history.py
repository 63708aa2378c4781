"""Change-history queries against their expected-result SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from duck_tables import duck
from refinery.plans import history

NAMES = ["post_change_history", "comment_change_history", "moved_comments", "daily_churn"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", NAMES)
def test_history_matches_expected_sql(spark, folder, name):
    assert_same(getattr(history, name)(spark, folder), duck(folder), getattr(history, name.upper() + "_SQL"))


def test_churn_law(spark, sf001):
    """new_ids + changed per day equals that day's rows of the change history."""
    from pyspark.sql import functions as F

    churn = history.daily_churn(spark, sf001).filter(F.col("entity") == "posts")
    hist = history.post_change_history(spark, sf001).groupBy(F.to_date("ingestion_time").alias("day")).count()
    joined = churn.join(hist, "day", "full").collect()
    assert all((r["new_ids"] or 0) + (r["changed"] or 0) == (r["count"] or 0) for r in joined)
