"""Approximate reports checked against exact answers within their stated tolerances."""

from __future__ import annotations

import math
import re

import pytest
from refinery.plans import gold
from refinery.plans.silver import CLEAN_COMMENTS_SQL, CLEAN_POSTS_SQL


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _shingles(text):
    words = [w for w in re.split(r"\s+", text.lower()) if w != ""]
    if len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_on_made_up_reposts(spark):
    # Made-up post bodies: an original, a repost with one extra word, exact copies and an unrelated text.
    base = "the quick brown fox jumps over the lazy dog near the river bank today"
    rows = [(1, base), (2, base + " again"), (3, base), (4, "completely different words live here now"),
            (5, "x"), (6, "x"), (7, "  X  ")]
    df = spark.createDataFrame(rows, "id bigint, body string")
    from refinery.operators.similarity import similar_pairs

    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in similar_pairs(df, "id", "body", 0.7).collect()}
    assert got[(1, 3)] == 1.0 and got[(5, 6)] == 1.0 and got[(5, 7)] == 1.0
    assert abs(got[(1, 2)] - 12 / 13) < 1e-12 and abs(got[(2, 3)] - 12 / 13) < 1e-12
    assert not any(4 in k for k in got)
