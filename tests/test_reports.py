"""Silver and bronze reports against their expected-result SQL on the landed tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from duck_tables import duck
from refinery.plans import reports

NAMES = ["current_post_snapshot", "post_version_rank", "comment_version_rank", "first_version_silver_posts",
         "first_version_silver_comments", "silver_reconciliation", "quarantine_reason_summary",
         "hidden_valid_posts", "payload_null_profile", "same_batch_conflicts", "daily_ingest_volume",
         "most_versioned_posts", "vanished_posts", "uncommented_posts", "orphan_comments", "author_scorecard",
         "top_commented_posts", "top_engaged_users", "prolific_commenters", "content_duplicate_comments",
         "heavy_key_profile"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_expected_sql(spark, folder, name):
    assert_same(getattr(reports, name)(spark, folder), duck(folder), getattr(reports, name.upper() + "_SQL"))


def test_current_snapshot_is_idempotent(spark, sf001):
    from refinery.operators.versions import latest, order_for
    from refinery.plans.entities import POSTS

    once = reports.current_post_snapshot(spark, sf001)
    twice = latest(once, order_for(once, POSTS.keys, POSTS.payload))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
