"""Domain mixing and the corpus pipeline. Texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from refinery.llm import domain_mixing as mixing

GAPS = ["", "  ", "\n\n", "one", " two  words ", "three\n\nshort\twords", "a\n\n\n b  c\t\td e", None, "... !", "x, y"]


def test_words_are_counted_whatever_parts_them(spark):
    docs = spark.createDataFrame(list(enumerate(GAPS)), "doc_id long, text string")
    counted = mixing.with_membership(docs, mixing.Mixture([])).select("doc_id", "_words").collect()
    assert {r[0]: int(r[1]) for r in counted} == {k: sum(any(c.isalnum() for c in w) for w in (t or "").split()) for k, t in enumerate(GAPS)}


def test_domains_are_told_apart_by_all_their_words(spark):
    """Each made-up domain has 300 words of its own, and no text holds more than a few of them."""
    rng = random.Random(8)
    text = lambda d: " ".join([f"{d}{rng.randrange(300)}" for _ in range(4)] + [f"both{rng.randrange(50)}" for _ in range(30)])
    rows = [(k, text(d), d) for k in range(1200) for d in ["abc"[k % 7 % 3]]]
    labelled = spark.createDataFrame(rows[:900] + [(None, "a1", "a"), (2000, None, "b"), (2001, "a1", None)], "doc_id long, text string, domain string")
    mixture = mixing.learn_domains(labelled, ["a", "b", "c", "unseen"], mixing.SAMPLE)
    found = mixing.with_membership(spark.createDataFrame(rows[900:], labelled.schema), mixture).collect()
    assert mixture.domains == ["a", "b", "c"] and all(abs(sum(r["_member"]) - 1) < 1e-9 for r in found)
    assert sum("abc"[int(np.argmax(r["_member"]))] == r["domain"] for r in found) >= 0.97 * len(found)


def test_one_domain_or_none(spark):
    docs = spark.createDataFrame([(1, "some words", "a"), (2, None, "a"), (3, "", None)], "doc_id long, text string, domain string")
    for rows in (docs, docs.filter("domain is null"), docs.limit(0)):
        assert mixing.mixed(rows, rows, {"a": 0.5, "b": 0.5}).count() == rows.count()


def made_up_members(spark):
    rng = random.Random(4)
    rows = [(k, rng.randint(1, 500), [p := rng.random() ** 3, 1 - p]) for k in range(300)]
    return rows, spark.createDataFrame(rows, "doc_id long, _words long, _member array<double>").checkpoint()


def expected_shares(members, least):
    """Lowest rate and share of the first domain once the made-up members are mixed half and half."""
    rows, df = members
    fitted = mixing.fit_rates(df, mixing.Mixture(["a", "b"]), {"a": 0.5, "b": 0.5}, least)
    rates = {r["doc_id"]: r["rate"] for r in mixing.rated(df, fitted, least).collect()}
    a, b = (np.array([rates[r[0]] * r[1] for r in rows])[:, None] * np.array([r[2] for r in rows])).sum(axis=0)
    return min(rates.values()), a / (a + b), (a + b) / sum(r[1] for r in rows)


def test_rates_bring_domains_to_their_targets(spark):
    least, share, size = expected_shares(made_up_members(spark), 0.0)
    assert 0 <= least < 1 and abs(share - 0.5) < 2e-3 and abs(size - 1) < 2e-3


def test_a_corpus_that_keeps_every_document_grows_towards_the_targets(spark):
    rows, df = made_up_members(spark)
    before = sum(r[1] * r[2][0] for r in rows) / sum(r[1] for r in rows)
    least, share, size = expected_shares((rows, df), mixing.KEEP_ALL)
    assert least >= 1 and before < 0.3 < 0.38 < share <= 0.5 and size > 1
